"""Parsing of change-feed message payloads.

A payload is JSON text describing one recipe change: ``change_id``, ``op``,
``changed_at`` (ISO-8601 UTC with milliseconds) and ``recipe``.  Payloads are
parsed once into Spark's VARIANT type, so field access and type checks stay
JVM-side, and JSON escapes such as ``\\u00e9`` are decoded by the parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# changed_at as the producer writes it: 'YYYY-MM-DDTHH:MM:SS.sssZ'.
CHANGED_AT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
CHANGED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

# Operations the feed defines, and the spellings producers use for update.
KNOWN_OPS = ("create", "update", "delete")
UPDATE_ALIASES = ("upsert", "merge")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_variant(payload: Column | str) -> Column:
    """The payload as a VARIANT when it is one complete JSON object, else NULL.

    The parser stops after the first JSON value, so the text must also start
    with '{', end with '}' (blanks around are allowed) and still parse inside an
    array and inside an object: no text after the object passes both.  Arrays,
    scalars, 'null', '', truncated text and objects that repeat a key give NULL.
    """
    p = _col(payload)
    v = F.try_parse_json(p)
    shaped = p.rlike(r"^\s*\{") & p.rlike(r"\}\s*\z")
    alone = F.try_parse_json(F.concat(F.lit("["), p, F.lit("]"))).isNotNull()
    alone &= F.try_parse_json(F.concat(F.lit('{"v":'), p, F.lit("}"))).isNotNull()
    return F.when(shaped & F.schema_of_variant(v).startswith("OBJECT") & alone, v)


# One complete JSON scalar: null, a boolean, a number or a string.
_JSON_SCALAR = r'^(null|true|false|-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|"(?s:.*)")\z'


def dead_letter_reason(payload: Column | str) -> Column:
    """Why a payload is not a change object: 'empty', 'not_object', 'not_json' or 'incomplete'.

    'not_object' is complete JSON whose top-level value is a scalar, null or
    an array; 'not_json' is anything else, such as truncated text or a value
    followed by more text.  'incomplete' is an object, of which some field is missing.
    """
    p = _col(payload)
    t = F.regexp_replace(p, r"^\s+|\s+\z", "")
    kind = F.schema_of_variant(F.try_parse_json(p))
    whole = (
        (kind.startswith("OBJECT") & t.startswith("{") & t.endswith("}"))
        | (kind.startswith("ARRAY") & t.startswith("[") & t.endswith("]"))
        | (~kind.startswith("OBJECT") & ~kind.startswith("ARRAY") & t.rlike(_JSON_SCALAR))
    )
    return (
        F.when(p.isNull() | (t == ""), F.lit("empty"))
        .when(payload_variant(p).isNotNull(), F.lit("incomplete"))
        .when(kind.isNotNull() & whole & ~kind.startswith("OBJECT"), F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )


def variant_string(v: Column, path: str) -> Column:
    """The JSON string at ``path``; NULL when absent, JSON null or not a string."""
    field = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(v, path, "string"))


def parse_changed_at(text: Column | str) -> Column:
    """TIMESTAMP (an instant, UTC) for 'YYYY-MM-DDTHH:MM:SS.sssZ' text, else NULL."""
    t = _col(text)
    return F.when(t.rlike(CHANGED_AT_SHAPE), F.try_to_timestamp(t, F.lit(CHANGED_AT_FORMAT)))


# Any ISO-8601 date and time with a zone.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def parse_instant(text: Column | str) -> Column:
    """TIMESTAMP for ISO-8601 text of any precision and zone, else NULL."""
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT), F.try_to_timestamp(t))


def normalized_op(op: Column | str) -> Column:
    """Operation lower-cased with blanks trimmed."""
    return F.lower(F.trim(_col(op)))


def op_class(op: Column | str, unknown: str | None = "other", merge_update: bool = False) -> Column:
    """Normalized operation mapped onto create/update/delete.

    ``merge_update`` folds 'upsert' and 'merge' into 'update'.  Anything else
    becomes ``unknown`` (NULL to mark it for removal).
    """
    n = normalized_op(op)
    if merge_update:
        n = F.when(n.isin(*UPDATE_ALIASES), F.lit("update")).otherwise(n)
    return F.when(n.isin(*KNOWN_OPS), n).otherwise(F.lit(unknown))


def parse_payload(df, payload: str = "payload", prefix: str = ""):
    """Add parsed payload fields to ``df``.

    Adds ``malformed`` plus change_id, op (exact text), changed_at_text,
    changed_at (TIMESTAMP) and the recipe fields url, name, cookTime, prepTime,
    ingredients, image, recipeYield, datePublished and description.  All
    parsed fields are NULL for malformed payloads.
    """
    tmp = f"{prefix}_payload_v"
    # Filters on parsed fields would be moved below a plain column, and each would parse the payload again.
    df = df.withColumn(tmp, F.explode(F.array(payload_variant(payload))))
    pv = F.col(tmp)
    fields = {
        "malformed": pv.isNull(),
        "change_id": variant_string(pv, "$.change_id"),
        "op": variant_string(pv, "$.op"),
        "changed_at_text": variant_string(pv, "$.changed_at"),
    }
    for name in ("url", "name", "ingredients", "image", "cookTime", "recipeYield",
                 "datePublished", "prepTime", "description"):
        fields[name] = variant_string(pv, f"$.recipe.{name}")
    df = df.withColumns({prefix + k: c for k, c in fields.items()})
    df = df.withColumn(prefix + "changed_at", parse_changed_at(F.col(prefix + "changed_at_text")))
    return df.drop(tmp)
