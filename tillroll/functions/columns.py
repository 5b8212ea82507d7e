"""Column expressions shared by the operators.

Money is stored in dollars to the cent. Sums of money are taken over whole cents as
64-bit integers, which is exact and independent of row order and partitioning, and
divided back to dollars once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product categories that are not merchandise (coupons, miscellany, pharmacy claims).
NON_MERCHANDISE_CATEGORIES: tuple[str, ...] = (
    "COUPON/MISC ITEMS",
    "MISCELLANEOUS",
    "COUPON",
    "MISC ITEMS",
    "PHARMACEUTICAL",
    "RX CLAIMS",
)

# Income brackets in ascending order, as stored in demographics.income.
INCOME_LEVELS: tuple[str, ...] = (
    "Under 15K",
    "15-24K",
    "25-34K",
    "35-49K",
    "50-74K",
    "75-99K",
    "100-124K",
    "125-149K",
    "150-174K",
    "175-199K",
    "200-249K",
    "250K+",
)
# Brackets from 100-124K up, which some analyses merge into one '100K+' level.
TOP_INCOME_LEVELS: tuple[str, ...] = INCOME_LEVELS[6:]
# Income levels after merging the top brackets, in ascending order.
COLLAPSED_INCOME_LEVELS: tuple[str, ...] = INCOME_LEVELS[:6] + ("100K+",)
# Age bands in ascending order, as stored in demographics.age.
AGE_LEVELS: tuple[str, ...] = ("19-24", "25-34", "35-44", "45-54", "55-64", "65+")
# Household sizes and kids counts in ascending order, as stored.
HOUSEHOLD_SIZE_LEVELS: tuple[str, ...] = ("1", "2", "3", "4", "5+")
KIDS_COUNT_LEVELS: tuple[str, ...] = ("0", "1", "2", "3+")

# English weekday names, Monday (1) first.
DAY_NAMES: tuple[str, ...] = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def cents(c: Column | str) -> Column:
    """Dollar amount as a whole number of cents (BIGINT); null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.rint(c * 100).cast("long")


def money_sum(c: Column | str) -> Column:
    """Exact sum of a dollar column, as DOUBLE dollars."""
    return F.sum(cents(c)) / F.lit(100.0)


def dollars(cents_col: Column | str) -> Column:
    """Whole cents back to DOUBLE dollars."""
    c = F.col(cents_col) if isinstance(cents_col, str) else cents_col
    return c / F.lit(100.0)


def half_even(c: Column, digits: int) -> Column:
    """Round by scaling and rounding half to even, as NumPy does."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as DOUBLE, null when whole is 0 or null."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def ratio(part: Column, whole: Column) -> Column:
    """part / whole as DOUBLE, null when whole is 0 or null."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from start to end (20 days 23 hours gives 20)."""
    return F.timestamp_diff("DAY", start, end)


def monday_weekday(ts: Column) -> Column:
    """Weekday number with Monday = 1 through Sunday = 7 (INT)."""
    return (F.weekday(ts) + F.lit(1)).cast("int")


def day_name(weekday: Column) -> Column:
    """English name of a Monday = 1 weekday number."""
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), weekday)


def daypart(hour: Column) -> Column:
    """Morning 6-11, Afternoon 12-16, Evening 17-20, otherwise Night/Early."""
    return (
        F.when((hour >= 6) & (hour < 12), "Morning")
        .when((hour >= 12) & (hour < 17), "Afternoon")
        .when((hour >= 17) & (hour < 21), "Evening")
        .otherwise("Night/Early")
    )


# Dayparts in the order they occur in a day.
DAYPARTS: tuple[str, ...] = ("Morning", "Afternoon", "Evening", "Night/Early")


def is_merchandise(category: Column) -> Column:
    """True unless the category is exactly one of the non-merchandise ones; null is kept."""
    return category.isNull() | ~category.isin(*NON_MERCHANDISE_CATEGORIES)


def collapse_income(income: Column) -> Column:
    """Merge the brackets from 100-124K up into '100K+'; others, null included, pass."""
    return F.when(income.isin(*TOP_INCOME_LEVELS), F.lit("100K+")).otherwise(income)


def income_segment(income: Column) -> Column:
    """Low (to 34K), Middle (35-99K), High (100K+) income; anything else 'Unknown'."""
    return (
        F.when(income.isin(*INCOME_LEVELS[:3]), "Low Income")
        .when(income.isin(*INCOME_LEVELS[3:6]), "Middle Income")
        .when(income.isin(*TOP_INCOME_LEVELS), "High Income")
        .otherwise("Unknown")
    )


def age_segment(age: Column) -> Column:
    """19-34, 35-54 or 55+ from the stored age band; anything else 'Unknown'."""
    return (
        F.when(age.isin("19-24", "25-34"), "19-34")
        .when(age.isin("35-44", "45-54"), "35-54")
        .when(age.isin("55-64", "65+"), "55+")
        .otherwise("Unknown")
    )


def kids_segment(kids_count: Column) -> Column:
    """'No Kids' when kids_count is exactly '0', otherwise 'With Kids' (null included)."""
    return F.when(kids_count.eqNullSafe(F.lit("0")), "No Kids").otherwise("With Kids")


def frequency_segment(mean_gap: Column) -> Column:
    """Shopping-frequency segment from the mean calendar-day gap between trips."""
    return (
        F.when(mean_gap <= 3, "Very Frequent")
        .when(mean_gap <= 7, "Frequent")
        .when(mean_gap <= 14, "Regular")
        .when(mean_gap <= 30, "Occasional")
        .otherwise("Infrequent")
    )


# Frequency segments from most to least frequent.
FREQUENCY_SEGMENTS: tuple[str, ...] = (
    "Very Frequent",
    "Frequent",
    "Regular",
    "Occasional",
    "Infrequent",
)
