"""Labels derived from dimension attributes and routing metadata."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age band labels, youngest first: at most 20 years, 21 to 30, above 30.
AGE_BANDS = ("20 and under", "21 to 30", "over 30")
# Gender labels: the exact code 'F' is female, every other value male.
GENDER_NAMES = ("female", "male")


def age_in_years(birthday: Column, as_of: str) -> Column:
    """Whole days from birthday to ``as_of`` divided by 365, truncated."""
    days = F.datediff(F.to_date(F.lit(as_of)), birthday)
    return F.when(days >= 0, F.floor(days / 365)).otherwise(-F.floor(-days / 365)).cast("int")


def age_group(birthday: Column, as_of: str, labels: tuple[str, str, str] = AGE_BANDS) -> Column:
    """Age band of a birthday at ``as_of``; null birthday gives null."""
    age = age_in_years(birthday, as_of)
    return (F.when(birthday.isNull(), F.lit(None).cast("string"))
            .when(age <= 20, labels[0]).when(age <= 30, labels[1]).otherwise(labels[2]))


def gender_name(gender: Column, labels: tuple[str, str] = GENDER_NAMES) -> Column:
    """'female' exactly for code 'F' (case and spaces matter), otherwise 'male', null included."""
    return F.when(F.coalesce(gender == "F", F.lit(False)), labels[0]).otherwise(labels[1])


def topic_for_table(table: Column, prefix: str = "ods_") -> Column:
    """Target topic of a change row: the prefix followed by the source table name."""
    return F.concat(F.lit(prefix), table)


def operation(change_type: Column) -> Column:
    """Case-folded change operation; both change formats agree after folding."""
    return F.lower(change_type)
