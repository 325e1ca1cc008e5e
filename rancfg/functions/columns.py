"""Column expressions used by the builders and reports.

Every function here returns a Spark ``Column`` built from built-in functions,
so the work stays inside whole-stage code generation; none of them runs
Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rancfg.functions.labels import LAYER_LABELS, LAYER_WIDTH


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dn_id(dn: Column | str, cls: str) -> Column:
    """First run of digits directly after ``<cls>-`` anywhere in a DN, as text.

    Matching is case-sensitive and not anchored to a segment start, so
    ``PLMN-PLMN/MRBTS-0123/...`` gives ``'0123'`` for ``MRBTS`` and
    ``mrbts-12`` gives NULL. NULL when the token is absent or not followed by
    a digit, or when the DN is NULL.
    """
    found = F.regexp_extract(_col(dn), f"{cls}-([0-9]+)", 1)
    return F.nullif(found, F.lit(""))


def has_dn_token(dn: Column | str, cls: str) -> Column:
    """True when ``<cls>-`` followed by a digit occurs in the DN."""
    return _col(dn).rlike(f"{cls}-[0-9]")


def cell_key(node: Column | str, cell: Column | str) -> Column:
    """``<node>-<cell>``; NULL if either part is NULL."""
    return F.concat(_col(node), F.lit("-"), _col(cell))


def site_of(name: Column | str, start: int = 2, length: int = 8) -> Column:
    """The site code cut from a cell name: characters 2 to 9 by default.

    A short name gives a short result and NULL gives NULL; nothing is trimmed.
    """
    return F.substring(_col(name), start, length)


def bandwidth_text(bw: Column | str) -> Column:
    """Stored bandwidth (100 kHz units) as MHz text, without a trailing ``.0``.

    14 gives ``'1.4'`` and 200 gives ``'20'``.
    """
    mhz = (_col(bw).cast("decimal(12,1)") / F.lit(10)).cast("decimal(12,1)")
    return F.regexp_replace(mhz.cast("string"), r"\.0$", "")


def bandwidth_mhz(bw: Column | str) -> Column:
    """Stored bandwidth as an exact decimal number of MHz."""
    return (_col(bw).cast("decimal(12,1)") / F.lit(10)).cast("decimal(12,1)")


def freq_bw(earfcn: Column | str, bw: Column | str) -> Column:
    """``<earfcn>/<MHz>``, e.g. ``'2000/1.4'``; NULL if either part is NULL."""
    return F.concat(_col(earfcn).cast("string"), F.lit("/"), bandwidth_text(bw))


def layer_of(
    cell_id: Column | str,
    labels: Sequence[str] = LAYER_LABELS,
    width: int = LAYER_WIDTH,
) -> Column:
    """Frequency layer of a cell number: right-closed blocks of ``width``.

    With the defaults 1-10 is the first label, 11-20 the second and so on up
    to 110; 0, negatives, numbers above the last block and NULL get NULL.
    """
    cid = _col(cell_id)
    top = width * len(labels)
    index = (F.floor((cid - 1) / F.lit(width)) + 1).cast("int")
    return F.when(
        cid.between(1, top),
        F.element_at(F.array(*[F.lit(x) for x in labels]), index),
    )


def layer_rank(
    layer: Column | str, labels: Sequence[str] = LAYER_LABELS
) -> Column:
    """1-based position of a layer label in the layer order; NULL if unknown."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), _col(layer))
    return F.when(pos > 0, pos.cast("int"))


def decode(code: Column | str, mapping: Mapping[int, str]) -> Column:
    """Replace a code by its label; unknown codes and NULL give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    return F.try_element_at(F.create_map(*pairs), _col(code))


def distinct_text(value: Column | str) -> Column:
    """Aggregate: the group's distinct values as one sorted text.

    Values are sorted ascending in their own type, rendered as text and joined
    with ``', '``. When the group holds a NULL, ``', nan'`` is appended, and an
    all-NULL group gives just ``'nan'``.
    """
    v = _col(value)
    joined = F.array_join(
        F.transform(F.array_sort(F.collect_set(v)), lambda x: x.cast("string")),
        ", ",
    )
    nulls = F.count(F.lit(1)) - F.count(v)
    return (
        F.when(F.count(v) == 0, F.lit("nan"))
        .when(nulls > 0, F.concat(joined, F.lit(", nan")))
        .otherwise(joined)
    )


def count_distinct_with_null(value: Column | str) -> Column:
    """Aggregate: number of distinct values, NULL counting as one value. For
    groups of few distinct values; shares its set with ``distinct_text``."""
    v = _col(value)
    return F.size(F.collect_set(v)) + F.when(
        F.count(F.lit(1)) > F.count(v), F.lit(1)
    ).otherwise(F.lit(0))


def sorted_set(value: Column | str) -> Column:
    """Aggregate: distinct non-NULL values sorted ascending (code-point order
    for text), as an array; empty when there are none."""
    return F.array_sort(F.collect_set(_col(value)))


def sorted_set_with_null(value: Column | str) -> Column:
    """Aggregate: like ``sorted_set``, with a NULL at the end if there was one."""
    v = _col(value)
    last = F.when(F.count(F.lit(1)) > F.count(v), F.array(F.lit(None))).otherwise(F.array())
    return F.concat(sorted_set(v), last)


def value_set(values: Column | str) -> Column:
    """The distinct values of an array, sorted, with a NULL at the end if it
    holds one."""
    return F.array_sort(F.array_distinct(_col(values)))


def snapshot_date(name: Column | str) -> Column:
    """Date from a leading ``year-month-day`` in a file name.

    Zero padding is optional (``2018-2-9`` is 9 February 2018). NULL when the
    name has no valid leading date.
    """
    lead = F.regexp_extract(_col(name), r"^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})(?![0-9])", 0)
    return F.when(lead != "", F.try_to_date(lead, "y-M-d"))
