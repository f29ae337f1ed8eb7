"""Form-encoded query strings to parameter maps, without Python UDFs.

A query string ``k=v&k=v`` is split on ``&``; each piece is cut at its first
``=``.  Values are form-decoded as UTF-8 (``+`` is a space).  Keys are never
decoded and stay case-sensitive.  When a key repeats, its last kept piece
wins.

Repeated keys are resolved with array operations before the map is built
(see :func:`lenient_map`), so "last wins" holds under any
``spark.sql.mapKeyDedupPolicy`` and no lambda re-evaluates the split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A '%' that does not start a two-hex-digit escape.
STRAY_PERCENT = r"%(?![0-9A-Fa-f]{2})"


def _needs_decoding(c: Column) -> Column:
    return (F.instr(c, "%") > 0) | (F.instr(c, "+") > 0)


def form_decode_lenient(c: Column) -> Column:
    """Form-decode, keeping a stray ``%`` as a literal character.  Values
    without '%' or '+' (most of them) skip the decoder."""
    decoded = F.try_url_decode(F.when(F.instr(c, "%") > 0, F.regexp_replace(c, STRAY_PERCENT, "%25"))
                               .otherwise(c))
    return F.when(_needs_decoding(c), decoded).otherwise(c)


def has_stray_percent(c: Column) -> Column:
    return c.rlike(STRAY_PERCENT)


def _key(p: Column) -> Column:
    return F.substring_index(p, "=", 1)


def _raw_value(p: Column) -> Column:
    return F.substr(p, F.instr(p, "=") + 1)


def _has_eq(p: Column) -> Column:
    return F.instr(p, "=") > 0


def empty_string_map() -> Column:
    return F.create_map().cast("map<string,string>")


# A piece with a non-empty key before its first '=': the key, and its value.
PIECE_KEY = r"(?:^|&)([^&=]+)="
PIECE_VALUE = r"(?:^|&)[^&=]+=([^&]*)"


def lenient_pieces(query: Column) -> tuple[Column, Column]:
    """Parallel arrays (keys, raw values) of the pieces the lenient rules
    keep: those with '=' and a non-empty key.  Two regular-expression scans,
    no lambdas."""
    return (F.regexp_extract_all(query, F.lit(PIECE_KEY), 1),
            F.regexp_extract_all(query, F.lit(PIECE_VALUE), 1))


def _lenient_value(raw: Column, null_literal_to_null: bool = True) -> Column:
    v = form_decode_lenient(raw)
    return F.when(v == "null", F.lit(None).cast("string")).otherwise(v) if null_literal_to_null else v


def lenient_map(keys: Column, raws: Column, null_literal_to_null: bool = True) -> Column:
    """Map from the arrays of :func:`lenient_pieces` (pass them as columns
    of an earlier projection so each is computed once).

    Most lines repeat no key; they take a direct ``map_from_arrays``.  Lines
    with a repeated key go through the sort-based "last wins" resolution.
    """
    values = F.transform(raws, lambda v: _lenient_value(v, null_literal_to_null))
    direct = F.map_from_arrays(keys, values)
    zipped = F.arrays_zip(keys.alias("k"), F.sequence(F.lit(1), F.greatest(F.size(keys), F.lit(1))).alias("i"),
                          raws.alias("p"))
    ordered = F.array_sort(F.filter(zipped, lambda e: e["k"].isNotNull()))
    following = F.slice(ordered, F.lit(2), F.greatest(F.size(ordered), F.lit(0)))
    lasts = F.filter(F.zip_with(ordered, following,
                                lambda a, b: F.when(b.isNull() | (b["k"] != a["k"]), a)),
                     lambda x: x.isNotNull())
    resolved = F.map_from_entries(F.transform(lasts, lambda x: F.struct(
        x["k"].alias("key"), _lenient_value(x["p"], null_literal_to_null).alias("value"))))
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), direct).otherwise(resolved)


def parse_query_lenient(query: Column, null_literal_to_null: bool = True) -> Column:
    """Lenient rules: skip pieces without '=' or with an empty key; empty
    values stay ''; a stray '%' is kept; the value 'null' becomes NULL with
    its key kept.  Prefer :func:`with_lenient_params` on a DataFrame, which
    computes the piece arrays once."""
    keys, raws = lenient_pieces(query)
    return lenient_map(keys, raws, null_literal_to_null)


def with_lenient_params(df, query: Column, out: str, null_literal_to_null: bool = True):
    """Add column ``out`` holding the lenient parameter map of ``query``
    (NULL query gives NULL), computing the piece arrays in their own
    projection."""
    keys, raws = lenient_pieces(query)
    staged = df.withColumns({"_pk": keys, "_pv": raws})
    return staged.withColumn(out, F.when(F.col("_pk").isNotNull(), lenient_map(
        F.col("_pk"), F.col("_pv"), null_literal_to_null))).drop("_pk", "_pv")


def with_strict_params(df, query: Column, out: str):
    """Add column ``out`` holding the strict parameter map of ``query``
    (NULL query gives NULL).

    The pieces with '=' and a non-empty key come from two regular
    expression scans; one filter drops those with a stray '%' or a blank
    decoded value; the kept arrays then go through the same "last wins"
    resolution as the lenient map (direct when no key repeats).  Each
    array is computed once in its own projection.
    """
    keys, raws = lenient_pieces(query)
    staged = df.withColumn("_pz", F.arrays_zip(keys.alias("k"), raws.alias("v")))

    def usable(e: Column) -> Column:
        raw = e["v"]
        decoded = F.when(_needs_decoding(raw), F.try_url_decode(raw)).otherwise(raw)
        return ~has_stray_percent(raw) & ~F.coalesce(decoded, F.lit("")).rlike(r"^\s*$")

    staged = staged.withColumn("_pz", F.filter(F.col("_pz"), usable))
    staged = staged.withColumns({"_pk": F.transform(F.col("_pz"), lambda e: e["k"]),
                                 "_pv": F.transform(F.col("_pz"), lambda e: e["v"])}).drop("_pz")
    return staged.withColumn(out, F.when(F.col("_pk").isNotNull(), lenient_map(
        F.col("_pk"), F.col("_pv"), null_literal_to_null=False))).drop("_pk", "_pv")


def last_piece_value(query: Column, key: str, ignore_case: bool = True) -> Column:
    """Value of the last piece whose key equals ``key`` (decoded, stray '%'
    kept); a piece without '=' has the value ''.  NULL when no piece has the
    key.  One regular-expression scan; no map is built."""
    flags = "(?i)" if ignore_case else ""
    pattern = rf"{flags}(?:^|&)(?:{_regex_literal(key)})(?:=([^&]*))?(?=&|$)"
    found = F.regexp_extract_all(query, F.lit(pattern), 1)
    return F.when(F.size(found) > 0, form_decode_lenient(F.element_at(found, -1)))


def _regex_literal(text: str) -> str:
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in text)


def selected_params(query: Column, keys: list[str] | tuple[str, ...],
                    null_literal_to_null: bool = True) -> Column:
    """The lenient parameter map restricted to ``keys``, read straight from
    the query text.  A value never holds '&', so with '&' put in front of
    the query every piece starts with '&': the key is present when
    ``&key=`` occurs, and its last piece's value is the text after the last
    ``&key=`` up to the next '&'.  Plain string searches (no regular
    expression, no lambda); the entries equal those of
    :func:`parse_query_lenient` for the same keys."""
    if not keys:
        return empty_string_map()
    q = F.concat(F.lit("&"), query)
    maps = []
    for k in keys:
        marker = f"&{k}="
        raw = F.substring_index(F.substring_index(q, marker, -1), "&", 1)
        maps.append(F.when(F.instr(q, marker) > 0,
                           F.create_map(F.lit(k), _lenient_value(raw, null_literal_to_null)))
                    .otherwise(empty_string_map()))
    return maps[0] if len(maps) == 1 else F.map_concat(*maps)


def merge_maps_right_wins(left: Column, right: Column) -> Column:
    """``left`` with every entry of ``right`` put over it."""
    return F.map_concat(F.map_filter(left, lambda k, v: ~F.map_contains_key(right, k)), right)


def skipped_piece_counts(query: Column) -> tuple[Column, Column]:
    """Pieces the lenient parser skips: (no '=', empty key)."""
    pieces = F.split(query, "&", -1)
    no_eq = F.size(F.filter(pieces, lambda p: ~_has_eq(p)))
    empty_key = F.size(F.filter(pieces, lambda p: _has_eq(p) & (_key(p) == "")))
    return no_eq, empty_key
