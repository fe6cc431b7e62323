"""kigyo: Spark-native company-data pipeline.

Extracts company records from stored profile pages, lands them as bronze JSON
Lines, validates and normalizes them, resolves duplicate records, detects fresh
hiring, funding and news activity, and scores each company's buying intent.

Every operator is a ``DataFrame -> DataFrame`` function (or a ``Column ->
Column`` expression) so that Catalyst plans the whole pipeline; Python runs
inside tasks only for Unicode NFKC, HTML parsing and user record handlers.
"""

__version__ = "0.1.0"
