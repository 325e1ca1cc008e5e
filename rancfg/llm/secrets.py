"""Find credentials in texts: known patterns, and random-looking strings.

Patterns catch secrets that announce themselves. The rest is found by the
Shannon entropy of a window that slides over every candidate string; the
counts of the window's characters are updated as one enters and one leaves.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
#: Strings that may be keys: long runs of key characters with a digit and a letter.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Per character class: the runs of the class in a string, and the least
#: entropy (bits a character) of some window in a random one. Hex digits of
#: either case can't reach more than 4 bits.
CLASSES = {"hex": (r"[0-9A-Fa-f]+", 3.0), "any": (r".+", 3.7)}
#: Random-looking strings that are no secrets: UUIDs, long numbers, paths and
#: dashed words, repeated placeholders.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^[0-9=+/_-]+$",
    r"^[A-Za-z/_-]*[/_-][A-Za-z]*[0-9]{0,4}$",
    r"(?i)example|placeholder|changeme|xxxx",
)
KINDS = ("assign", "access", "hex", "entropy")
SPAN = "struct<start: int, end: int, kind: int, match: string>"
#: Spans that are held in one array while more are added or looked up.
CHUNK = 64


def _found(text: Column, pattern: str, kind: str) -> Column:
    """``(start, end, kind, match)`` of each leftmost non-overlapping match of
    ``pattern``, in code points from 0.

    The pieces between matches and the matches alternate, so their lengths
    give the positions.
    """
    between = F.transform(F.split(text, pattern), F.length)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.expr(f"cast(array() as array<{SPAN}>)")

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["match"])
        last = F.concat(done["last"], F.array(F.struct(start.alias("start"), end.alias("end"), F.lit(KINDS.index(kind)).alias("kind"), pair["match"].alias("match"))))
        full = F.size(done["last"]) == CHUNK - 1
        return F.struct(F.when(full, F.concat(done["chunks"], F.array(last))).otherwise(done["chunks"]).alias("chunks"), F.when(full, empty).otherwise(last).alias("last"), end.alias("at"))

    # Finds are gathered in chunks, since each one added copies the array.
    start = F.struct(F.expr(f"cast(array() as array<array<{SPAN}>>)").alias("chunks"), empty.alias("last"), F.lit(0).alias("at"))
    pairs = F.filter(F.zip_with(between, matches, lambda gap, m: F.struct(gap.alias("gap"), m.alias("match"))), lambda p: p["match"].isNotNull())
    joined = F.aggregate(pairs, start, step, lambda done: F.concat(F.flatten(done["chunks"]), done["last"]))
    return F.when(text.rlike(pattern), joined).otherwise(empty)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also if ``use`` loops over it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _apart(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of ``others``, which are looked through by chunks."""
    low, high = (lambda c: F.array_min(F.transform(c, lambda o: o["start"]))), (lambda c: F.array_max(F.transform(c, lambda o: o["end"])))
    starts = F.when(F.size(others) > 0, F.sequence(F.lit(1), F.size(others), F.lit(CHUNK))).otherwise(F.array().cast("array<int>"))
    chunks = F.transform(F.transform(starts, lambda i: F.slice(others, i, CHUNK)), lambda c: F.struct(low(c).alias("start"), high(c).alias("end"), c.alias("spans")))
    meet = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    return _once(chunks, lambda found: F.filter(spans, lambda m: ~F.exists(found, lambda c: meet(c, m) & F.exists(c["spans"], lambda o: meet(o, m)))))


#: Counts up to 31 take five bits each, twelve of them in a number; the key
#: characters from "+" to "z" need seven numbers.
BITS, PACKED, FIRST_CODE, NUMBERS = 5, 12, 43, 7


def window_entropy(string: Column, width: int = 20, enough: float = 99.0) -> Column:
    """The highest Shannon entropy, in bits a character, of ``width`` (31 at
    most) consecutive characters of ``string``; 0 if it is shorter.

    The string holds key characters only. The state has the packed counts of
    the characters in the window and the sum of ``count * log2(count)``; a step
    changes two counts. Once a window has ``enough`` entropy, the rest isn't
    looked at.
    """
    weight = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))
    start = F.struct(F.array_repeat(F.lit(0).cast("long"), NUMBERS).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    one = lambda code: F.call_function("shiftleft", F.lit(1).cast("long"), code % PACKED * BITS)
    count = lambda counts, code: F.call_function("shiftright", F.get(counts, F.floor(code / PACKED).cast("int")), code % PACKED * BITS).bitwiseAND(F.lit(31))

    def over(codes: Column) -> Column:
        def step(s: Column, i: Column) -> Column:
            new, old = F.get(codes, i), F.when(i >= width, F.get(codes, i - width))
            n_new, n_old = count(s["counts"], new), count(s["counts"], old)
            change = weight(n_new + 1) - weight(n_new) + F.coalesce(weight(n_old - 1) - weight(n_old), F.lit(0.0))
            moved = lambda n, k: n + F.when(F.floor(new / PACKED) == k, one(new)).otherwise(F.lit(0)) - F.when(F.floor(old / PACKED) == k, one(old)).otherwise(F.lit(0))
            counts = F.when(new == old, s["counts"]).otherwise(F.transform(s["counts"], moved))
            total = s["total"] + F.when(new == old, F.lit(0.0)).otherwise(change)
            best = F.when(i >= width - 1, F.greatest(s["best"], F.log2(F.lit(float(width))) - total / width)).otherwise(s["best"])
            return F.when(s["best"] >= enough, s).otherwise(F.struct(counts.alias("counts"), total.alias("total"), best.alias("best")))

        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda s: s["best"])

    # One array of character codes, so that each is read by its place.
    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c) - FIRST_CODE)
    return F.when(F.length(string) < width, F.lit(0.0)).otherwise(_once(codes, over))


def _random(string: Column, width: int) -> Column:
    """Whether ``string`` has a run of some class with a digit, a letter and a
    window of the class's least entropy."""

    def of(pattern: str, least: float) -> Column:
        runs = F.regexp_extract_all(string, F.lit(pattern), F.lit(0))
        mixed = lambda run: (F.length(run) >= width) & run.rlike("[0-9]") & run.rlike("[A-Za-z]")
        return F.exists(F.filter(runs, mixed), lambda run: window_entropy(run, width, least) >= least)

    return F.when(string.rlike("|".join(ALLOWED)), F.lit(False)).otherwise(reduce(or_, [of(*c) for c in CLASSES.values()]))


def scan_secrets(docs: DataFrame, width: int = 20) -> DataFrame:
    """``(doc_id, secrets)`` for every row of ``docs``: the array of found
    spans ``(start, end, kind, match)`` of its whole text, by start and kind.

    Kinds are positions in ``KINDS``: a value of six or more characters
    assigned to a name such as ``password``, an access key id of twenty or
    more, a hex run of 24 or more, and other strings with a high-entropy
    window, unless allow-listed or overlapping one of the former. A NULL or
    empty text has none; repeated rows are scanned each; ids may be NULL.
    """
    text = F.col("text")
    assign = F.filter(_found(text, ASSIGN, "assign"), lambda m: F.length(F.regexp_extract(m["match"], ASSIGN, 1)) >= 6)
    access = F.filter(_found(text, ACCESS, "access"), lambda m: F.length(m["match"]) >= 20)
    runs = _found(text, HEX.replace("+", "{24,}"), "hex")
    base = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("base", F.concat(assign, access, runs))
    random = F.filter(_found(text, CANDIDATE, "entropy"), lambda m: _random(m["match"], width))
    both = base.select("doc_id", "base", random.alias("random"))
    apart = _apart(F.col("random"), F.col("base"))
    order = "array_sort(found, (a, b) -> case when a.start != b.start then a.start - b.start else a.kind - b.kind end)"
    return both.select("doc_id", F.concat("base", apart).alias("found")).select("doc_id", F.expr(order).alias("secrets"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of pattern finds of each kind, a digest of
    their spans, and all spans as ``kind:start:end`` text."""
    named = lambda spans: F.array_join(F.transform(spans, lambda m: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), m["kind"] + 1), m["start"], m["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda m: m["kind"] == KINDS.index(kind))).cast("long")
    return scan_secrets(docs).select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(named(F.filter("secrets", lambda m: m["kind"] < 3)), 256).alias("base_sha256"),
        named(F.col("secrets")).alias("spans"),
    )
