"""Opening lines for sales calls, from what a company did lately and its past deals.

Lines are put together from fixed phrases, so each can be traced to the
activity and the deals that it came from.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kigyo.functions.timeutil import day_start_lit

#: What to say about an activity of each type; %s is its title.
OCCASIONS = {
    "funding": "「%s」のニュースを拝見しました。事業拡大に向けたご準備についてお話しできれば幸いです。",
    "job_posting": "「%s」の求人を拝見しました。採用を強化されている背景についてお聞かせいただけますか。",
    "news": "「%s」の記事を拝見しました。今後のお取り組みについてお聞かせいただけますか。",
    "ir_filing": "「%s」を拝見しました。今期の重点課題についてお聞かせいただけますか。",
}
NO_OCCASION = "最近の営業活動の課題についてお聞かせいただけますか。"

#: How to greet a company, by what became of its deals.
GREETINGS = {
    "customer": "いつもお世話になっております。",
    "in_talks": "先日よりご検討いただき、ありがとうございます。",
    "lost": "以前ご検討いただき、ありがとうございました。",
    "new": "突然のご連絡失礼いたします。",
}


def call_openers(
    companies: DataFrame, activities: DataFrame, deals: DataFrame, as_of: str | _dt.date = "2024-06-30", days: int = 30
) -> DataFrame:
    """One ``opening_line`` per company, with its ``relationship`` and the ``activity_id`` that it speaks of.

    The occasion is the newest activity with a title of the last ``days`` days
    up to ``as_of``, funding before all others, since it is the rarest; without
    one the line is a general question.  Only deals opened by ``as_of`` count:
    a won deal makes a customer, else an open one talks, else a lost one a past contact.
    """
    end = day_start_lit(as_of, days_back=-1)
    recent = activities.filter(
        (F.col("activity_date") >= day_start_lit(as_of, days_back=days - 1)) & (F.col("activity_date") < end)
        & F.col("activity_type").isin(*OCCASIONS) & (F.col("title") != "")
    )
    newest = F.struct(F.col("activity_type") == "funding", "activity_date", "activity_id", "created_at")
    occasion = recent.groupBy("company_id").agg(F.max_by(F.struct("activity_id", "activity_type", "title"), newest).alias("occasion"))
    known = deals.filter(F.col("created_at") < end)
    closed = F.coalesce(F.col("closed_at") < end, F.lit(True))  # a deal closed later was still open
    stage = F.when(F.col("stage").isin("won", "lost") & closed, F.col("stage")).otherwise("open")
    history = known.select("company_id", stage.alias("stage")).groupBy("company_id").agg(
        F.bool_or(F.col("stage") == "won").alias("won"), F.bool_or(F.col("stage") == "open").alias("open")
    )
    relationship = (
        F.when(F.col("won"), "customer").when(F.col("open"), "in_talks").when(F.col("won").isNotNull(), "lost").otherwise("new")
    )
    found = (
        companies.select("company_id", "company_name").join(occasion, "company_id", "left").join(history, "company_id", "left")
        .select("company_id", "company_name", "occasion.*", relationship.alias("relationship"))
    )
    about, greeting = F.lit(NO_OCCASION), F.lit(None).cast("string")
    for kind, phrase in OCCASIONS.items():
        before, after = phrase.split("%s")
        about = F.when(F.col("activity_type") == kind, F.concat(F.lit(before), "title", F.lit(after))).otherwise(about)
    for kind, phrase in GREETINGS.items():
        greeting = F.when(F.col("relationship") == kind, F.lit(phrase)).otherwise(greeting)
    line = F.concat(F.coalesce("company_name", F.lit("ご担当者")), F.lit("様、"), greeting, about)
    return found.select("company_id", "relationship", "activity_id", line.alias("opening_line"))
