"""Column expressions for survey answers and provenance codes.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Answer codes for "prefer not to answer", "skip" and "don't know".
PREFER_NOT_TO_ANSWER = 903079
SKIP = 903096
DONT_KNOW = 903087
NON_ANSWERS = (PREFER_NOT_TO_ANSWER, SKIP, DONT_KNOW)

# The part after the last underscore that has text on both sides of it.
_SUFFIX_PATTERN = r"^.+_(.+)$"


def is_opaque_code(code: Column) -> Column:
    """Codes whose suffix carries no meaning (neighborhood and mood surveys) or no prefix."""
    low = F.lower(code)
    return low.contains("cope_") | low.contains("sdoh_") | ~code.contains("_")


def clean_answer_code(code: Column) -> Column:
    """Strip the survey prefix from an answer code: ``PMI_Skip`` becomes ``Skip``.

    Opaque codes are kept whole; a code with no usable suffix becomes null.
    """
    suffix = F.nullif(F.regexp_extract(code, _SUFFIX_PATTERN, 1), F.lit(""))
    return F.when(code.isNull(), F.lit(None).cast("string")) \
        .when(is_opaque_code(code), code) \
        .otherwise(suffix)


def number_as_text(x: Column) -> Column:
    """A double as text: whole numbers without a decimal point, others in plain decimals,
    with exactly the digits that the number's shortest text has."""
    text = x.cast("string")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_extract(text, r"([\d.]+)E", 1), r"\.0$|\.", "")
    power = F.regexp_extract(text, r"E(-?\d+)", 1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.concat(digits, F.repeat(F.lit("0"), power + 1 - F.length(digits)))
    split = F.concat(digits.substr(F.lit(1), power + 1), F.lit("."), digits.substr(power + 2, F.length(digits)))
    plain = F.when(power < 0, small).when(F.length(digits) <= power + 1, whole).otherwise(split)
    return F.when(text.contains("E"), F.concat(sign, plain)).otherwise(F.regexp_replace(text, r"\.0$", ""))


def is_ehr_source(src_id: Column) -> Column:
    """Provenance marks an EHR site: ``src_id`` starts with ``ehr site`` in any case."""
    return F.lower(src_id).startswith("ehr site")
