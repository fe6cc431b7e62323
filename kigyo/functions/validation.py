"""Record validation rules as one native array expression.

Rules and messages, in order:

* ``company_name is required`` when the name is null or '' (white space passes);
* ``invalid corporate_number: {value}`` when the number is non-empty and is not
  exactly 13 Unicode decimal digits, optionally followed by one line feed;
* ``invalid postal_code: {value}`` when the postal code is non-empty and is not
  3 digits, an optional '-', then 4 digits, optionally followed by one line feed;
* ``employee_count must be a non-negative integer`` when the count is negative,
  or, for a text column, is not an integer literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MSG_NAME_REQUIRED = "company_name is required"
MSG_BAD_NUMBER = "invalid corporate_number: "
MSG_BAD_POSTAL = "invalid postal_code: "
MSG_BAD_EMPLOYEES = "employee_count must be a non-negative integer"

CORPORATE_NUMBER_RE = "^\\p{Nd}{13}\\n?\\z"
POSTAL_CODE_RE = "^\\p{Nd}{3}-?\\p{Nd}{4}\\n?\\z"


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def name_error(name: Column) -> Column:
    return F.when(name.isNull() | (name == F.lit("")), F.lit(MSG_NAME_REQUIRED))


def number_error(number: Column) -> Column:
    return F.when(_non_empty(number) & ~number.rlike(CORPORATE_NUMBER_RE), F.concat(F.lit(MSG_BAD_NUMBER), number))


def postal_error(postal: Column) -> Column:
    return F.when(_non_empty(postal) & ~postal.rlike(POSTAL_CODE_RE), F.concat(F.lit(MSG_BAD_POSTAL), postal))


def employees_error(employees: Column) -> Column:
    """Integer columns fail when negative; null passes."""
    return F.when(employees.isNotNull() & (employees < 0), F.lit(MSG_BAD_EMPLOYEES))


def validation_errors(
    name: Column,
    number: Column,
    postal: Column | None = None,
    employees: Column | None = None,
    employees_bad: Column | None = None,
) -> Column:
    """Ordered list of error messages; an empty list means the record passes.

    ``employees_bad`` overrides the employee rule with a precomputed boolean,
    for inputs whose headcount is not an integer column (such as JSON text).
    """
    checks = [name_error(name), number_error(number)]
    if postal is not None:
        checks.append(postal_error(postal))
    if employees_bad is not None:
        checks.append(F.when(employees_bad, F.lit(MSG_BAD_EMPLOYEES)))
    elif employees is not None:
        checks.append(employees_error(employees))
    return F.array_compact(F.array(*checks))
