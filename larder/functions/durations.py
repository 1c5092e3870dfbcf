"""ISO-8601 durations as minutes, computed with built-in Spark expressions.

Recipe archives carry cooking and preparation times as ISO-8601 duration
text such as ``PT1H30M``.  Everything here is a ``Column`` expression (or the
equivalent SQL text), so the work stays inside the JVM and whole-stage code
generation; no Python runs per row.

Accepted grammar: an optional sign, ``P``, then optional weeks, days and a
``T`` part with optional hours, minutes and seconds.  Each number is digits
with an optional fraction after ``.`` or ``,``, and at least one number must be
present.  Years and months have no fixed length in minutes, so they are
invalid, as is any lower-case letter, blank or trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-match pattern of an accepted duration.  Groups: 1 sign, 2 weeks,
# 3 days, 4 hours, 5 minutes, 6 seconds.  ``\z`` (not ``$``) so that a
# trailing newline does not match.
DURATION_PATTERN = (
    r"^([+-]?)P(?:([0-9]+(?:[.,][0-9]+)?)W)?(?:([0-9]+(?:[.,][0-9]+)?)D)?"
    r"(?:T(?:([0-9]+(?:[.,][0-9]+)?)H)?(?:([0-9]+(?:[.,][0-9]+)?)M)?(?:([0-9]+(?:[.,][0-9]+)?)S)?)?\z"
)

# Seconds per unit, in the order of the pattern's groups 2 to 6.
UNIT_SECONDS = (("W", 604800), ("D", 86400), ("H", 3600), ("M", 60), ("S", 1))

# The preprocess gate: a digit directly followed by H or M somewhere in the text.
HOURS_OR_MINUTES_GATE = r"[0-9][HM]"

# Text that stands for "no duration given" rather than a malformed one.
MISSING_TEXTS = ("", "PT")

# Difficulty thresholds in total minutes: easy below 30, hard above 60,
# medium from 30 to 60 inclusive.
DIFFICULTY_EASY_BELOW = 30.0
DIFFICULTY_HARD_ABOVE = 60.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_duration(c: Column | str) -> Column:
    """TRUE when the text fully matches the grammar with at least one number."""
    c = _col(c)
    return F.coalesce(c.rlike(DURATION_PATTERN) & c.rlike("[0-9]"), F.lit(False))


def is_missing_duration(c: Column | str) -> Column:
    """TRUE for NULL, '' and bare 'PT': values that were never filled in."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TEXTS)


def duration_minutes(c: Column | str, on_invalid: str = "null") -> Column:
    """Minutes of an ISO-8601 duration as DOUBLE; NULL when missing or invalid.

    minutes = sign * (W*604800 + D*86400 + H*3600 + M*60 + S) / 60, summed in
    seconds and divided last.  With ``on_invalid="error"`` a value that is
    neither missing nor valid fails the job instead of giving NULL.
    """
    if on_invalid not in ("null", "error"):
        raise ValueError("on_invalid must be 'null' or 'error'")
    c = _col(c)
    seconds = None
    for unit, unit_seconds in UNIT_SECONDS:
        # Once the full pattern has matched, each unit letter occurs at most
        # once, so a short pattern per unit finds its number cheaply.
        pattern = _unit_pattern(unit)
        number = F.translate(F.regexp_extract(c, pattern, 1), ",", ".")
        # Only non-empty matches are cast: a failing cast costs an exception.
        value = F.when(number != "", number.cast("double")).otherwise(F.lit(0.0))
        term = value * F.lit(float(unit_seconds))
        seconds = term if seconds is None else seconds + term
    sign = F.when(c.startswith("-"), F.lit(-1.0)).otherwise(F.lit(1.0))
    minutes = F.when(is_valid_duration(c), sign * seconds / F.lit(60.0))
    if on_invalid == "error":
        bad = ~is_valid_duration(c) & ~is_missing_duration(c)
        minutes = F.when(
            bad, F.raise_error(F.concat(F.lit("invalid ISO-8601 duration: "), c))
        ).otherwise(minutes).cast("double")
    return minutes


def passes_gate(c: Column | str) -> Column:
    """TRUE when a digit is directly followed by 'H' or 'M' in the text."""
    return F.coalesce(_col(c).rlike(HOURS_OR_MINUTES_GATE), F.lit(False))


def gated_minutes(c: Column | str) -> Column:
    """Minutes only for valid text that also passes the hours-or-minutes gate.

    This is the rule the preprocess job applies, so 'PT45S' or 'P1D' count as
    having no usable minutes even though they are valid durations.
    """
    return F.when(passes_gate(c), duration_minutes(c))


# Java writes doubles as 'iii.fff' within [1e-3, 1e7) and as 'd.dddE[-]n'
# outside it; Java's formatter writes '%.Ne' as 'd.ddde+nn'.  Groups: 1 the
# mantissa, 2 the decimal exponent.
_SCIENTIFIC_TEXT = r"^(-?[0-9](?:\.[0-9]+)?)[eE]([+-]?[0-9]+)$"
# Wide enough for 16 integer digits and 17 significant digits after 1e-4.
_POSITIONAL_DECIMAL = "decimal(38,22)"


def _significant_digits(java: Column) -> Column:
    """Number of significant digits in Java's text for a non-zero double."""
    digits = F.regexp_replace(F.regexp_extract(java, r"^-?([0-9.]+)", 1), r"\.", "")
    return F.length(F.regexp_replace(F.regexp_replace(digits, "^0+", ""), "0+$", ""))


def _rare_double_text(m: Column) -> Column:
    """:func:`double_text` for values outside Java's short positional range, or with 17+ digits."""
    java = m.cast("string")
    n = _significant_digits(java)

    def reads_back(text: Column) -> Column:
        return F.coalesce(text.try_cast("double") == m, F.lit(False))

    # With 17 or more digits the shortest form may be a rounding to 15 or 16
    # digits; 17 digits always read back.  Shorter output may be one digit long.
    to_15, to_16, to_17 = (F.format_string(f"%.{k - 1}e", m) for k in (15, 16, 17))
    fewer = F.when(n >= 2, F.printf(F.concat(F.lit("%."), (n - 2).cast("string"), F.lit("e")), m))
    digits = (
        F.when(n >= 17, F.when(reads_back(to_15), to_15).when(reads_back(to_16), to_16).otherwise(to_17))
        .when(reads_back(fewer), fewer)
        .otherwise(java)
    )

    plain = F.regexp_replace(digits.cast(_POSITIONAL_DECIMAL).cast("string"), "0+$", "")
    positional = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)

    mantissa = F.regexp_replace(F.regexp_replace(F.regexp_extract(digits, _SCIENTIFIC_TEXT, 1), "0+$", ""), r"\.$", "")
    exp = F.regexp_extract(digits, _SCIENTIFIC_TEXT, 2).cast("int")
    magnitude = F.abs(exp).cast("string")
    scientific = F.concat(mantissa, F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
                          F.when(F.abs(exp) < 10, F.concat(F.lit("0"), magnitude)).otherwise(magnitude))
    return F.when((F.abs(m) >= 1e-4) & (F.abs(m) < 1e16), positional).otherwise(scientific)


def double_text(m: Column | str) -> Column:
    """Shortest round-trip decimal text of a DOUBLE, written as Python writes floats.

    '15.0', '1.5', '-5.0', '12345678.9', '0.00015'; below 1e-4 and from 1e16
    on the short scientific form '1.5e-05' / '1e+16'.  NULL stays NULL.

    Digits come from Java's text, which is shortest except that it sometimes
    prints too many: 17 or 18 digits where 15 or 16 read back, or '4.9E-324'
    for '5e-324'.  Then the shortest rounding that reads back as the same
    double is used.  The positional form is that text cast to a wide decimal,
    the scientific form its mantissa and exponent rewritten.
    """
    m = _col(m)
    java = m.cast("string")
    digit_count = F.length(java) - F.when(java.startswith("-"), F.lit(2)).otherwise(F.lit(1))
    # Within [1e-3, 1e7) Java writes positionally like Python; with at most
    # 16 digits its text is already the shortest, so most values stop here.
    java_is_shortest = (F.abs(m) >= 1e-3) & (F.abs(m) < 1e7) & ~java.contains("E") & (digit_count <= 16)
    # The rare values take the long route inside a lambda, which Spark
    # evaluates without generating code: inlined, it would make the generated
    # method of the whole stage too large for the JIT compiler, and every row
    # would run interpreted.
    rare = F.transform(F.array(m), _rare_double_text).getItem(0)
    return F.when(m.isNull(), F.lit(None).cast("string")).when(java_is_shortest | (m == 0), java).otherwise(rare)


def minutes_text(minutes: Column | str, missing: str = "NA") -> Column:
    """Preprocessed duration text from a minutes column: round-trip text, or 'NA' for NULL.

    Pass a column that already holds :func:`gated_minutes`; the formatting
    reads its input many times, so it should be a plain column reference
    rather than the whole parsing expression.
    """
    return F.coalesce(double_text(minutes), F.lit(missing))


def with_minutes(df, columns: dict, gated: bool = True):
    """Add one minutes column per ``{new_name: duration_column}`` in one projection.

    Computing minutes once as columns, before any expression that reads them
    several times (totals, labels, text), keeps the parsing expression from
    being repeated inside generated code.
    """
    convert = gated_minutes if gated else duration_minutes
    return df.withColumns({name: convert(src) for name, src in columns.items()})


def text_minutes(c: Column | str) -> Column:
    """Minutes back from preprocessed text; 'NA' and any other text give NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?[0-9]"), c.try_cast("double"))


def total_minutes(cook: Column | str, prep: Column | str) -> Column:
    """cook + prep as DOUBLE; NULL when either side is NULL."""
    return (_col(cook) + _col(prep)).cast("double")


def difficulty(total: Column | str, null_label: str | None = "medium") -> Column:
    """'easy' under 30 minutes, 'hard' over 60, 'medium' otherwise.

    Exactly 30 and exactly 60 are medium.  A NULL total is also medium by
    default (it falls through to the last branch); ``null_label`` changes that.
    """
    t = _col(total)
    label = (
        F.when(t < DIFFICULTY_EASY_BELOW, F.lit("easy"))
        .when(t > DIFFICULTY_HARD_ABOVE, F.lit("hard"))
        .otherwise(F.lit("medium"))
    )
    if null_label != "medium":
        label = F.when(t.isNull(), F.lit(null_label)).otherwise(label)
    return label


def _unit_pattern(unit: str) -> str:
    """Pattern whose group 1 is the number before ``unit`` in an already validated duration."""
    number = r"([0-9]+(?:[.,][0-9]+)?)"
    return r"T(?:[0-9.,]+H)?" + number + "M" if unit == "M" else number + unit


def duration_minutes_sql(arg: str) -> str:
    """The same computation as :func:`duration_minutes`, as Spark SQL text over ``arg``."""
    pattern = DURATION_PATTERN.replace("\\", "\\\\")
    terms = []
    for unit, unit_seconds in UNIT_SECONDS:
        unit_pattern = _unit_pattern(unit).replace("\\", "\\\\")
        number = f"translate(regexp_extract({arg}, '{unit_pattern}', 1), ',', '.')"
        terms.append(f"(CASE WHEN {number} <> '' THEN CAST({number} AS DOUBLE) ELSE 0D END) * {unit_seconds}D")
    return (
        f"CASE WHEN {arg} RLIKE '{pattern}' AND {arg} RLIKE '[0-9]' THEN "
        f"(CASE WHEN startswith({arg}, '-') THEN -1D ELSE 1D END) * ({' + '.join(terms)}) / 60D END"
    )


DURATION_FUNCTION_NAME = "iso_duration_minutes"


def register_duration_function(spark, name: str = DURATION_FUNCTION_NAME) -> str:
    """Register ``name(text) -> DOUBLE`` as a temporary SQL function.

    It is a SQL function, not a Python UDF: Spark inlines its body, so calls
    in select lists, WHERE clauses and aggregates are code-generated like any
    built-in expression.  Returns the registered name.
    """
    if not name.isidentifier():
        raise ValueError(f"not a valid function name: {name!r}")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(d STRING) RETURNS DOUBLE "
        f"RETURN {duration_minutes_sql('d')}"
    )
    return name
