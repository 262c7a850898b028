"""Document fingerprints that add up: a homomorphic hash of the multiset of
paragraphs (Clarke et al., "Incremental multiset hash functions", 2003).

Each paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors, each component modulo 2**32. The order of the
paragraphs therefore does not matter, texts joined by a line end have the sum of
their fingerprints, and an edit costs only the paragraphs that it touches: take
off the old ones, add the new ones.

The first components are sums of hashes of whole paragraphs and tell different
documents apart. The others sum the single bits of the hashes of all five-word
runs within the paragraphs; read as votes for and against each bit, they are
random projections of the document, and the cosine between two of them estimates
how much the documents have in common.

Only DataFrame functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotcube.llm.tables import save, small_side

MODULUS = 1 << 32
#: Components that identify paragraphs, and bits that are summed of each word run.
IDENTITY, BITS = 4, 64
WORDS = 5
WIDTH = IDENTITY + 1 + BITS

#: Documents are put in order in stretches of about this many bytes, at least
#: ``STRETCHES`` of them. Quantiles of the ids place them; a stretch never needs
#: more than ``QUANTILES``, as the ids between two of them are cut evenly.
TOGETHER = 256 << 20
STRETCHES, QUANTILES = 200, 1000


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``vector``: the fingerprint of all paragraphs in the ``text``
    of the rows that share ``keys``.

    Paragraphs end at ``\\n``. An empty text is one empty paragraph; a null one
    counts as empty. Two 32-bit sums share each 64-bit counter, which holds them
    for up to 2**31 word runs.
    """
    paragraphs = texts.select(*keys, F.explode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("_paragraph"))
    words = F.array_remove(F.split("_paragraph", r"[\x20\t-\r]+"), "")
    starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - WORDS, F.lit(0)))
    runs = (paragraphs.select(*keys, "_paragraph", words.alias("_words"))
            .select(*keys, "_paragraph", "_words", F.explode(starts).alias("_start"))
            .select(*keys, F.when(F.col("_start") == 0, F.col("_paragraph")).alias("_paragraph"),
                    F.when(F.size("_words") > 0, F.xxhash64(F.slice("_words", F.col("_start") + 1, F.lit(WORDS)))).alias("_run")))
    whole = [F.when(F.col("_paragraph").isNotNull(), F.xxhash64(F.lit(seed), "_paragraph")) for seed in range(IDENTITY)]
    sums = [F.sum(x.bitwiseAND(F.lit(MODULUS - 1))).alias(f"whole{i}") for i, x in enumerate(whole)]
    votes = [F.sum(F.shiftrightunsigned("_run", j).bitwiseAND(F.lit(1 + MODULUS))).alias(f"bits{j}") for j in range(BITS // 2)]
    summed = runs.groupBy(*keys).agg(*sums, F.count("_run").alias("runs"), *votes)
    low = lambda c: F.coalesce(F.col(c), F.lit(0)).bitwiseAND(F.lit(MODULUS - 1))
    high = lambda c: F.shiftrightunsigned(F.coalesce(F.col(c), F.lit(0)), 32)
    return summed.select(*keys, F.array(
        *(low(f"whole{i}") for i in range(IDENTITY)), low("runs"),
        *(low(f"bits{j}") for j in range(BITS // 2)), *(high(f"bits{j}") for j in range(BITS // 2))).alias("vector"))


def nothing() -> Column:
    """The fingerprint of no paragraph at all."""
    return F.array_repeat(F.lit(0).cast("long"), WIDTH)


def plus(a: Column, b: Column) -> Column:
    """The fingerprint of the paragraphs of both."""
    return F.zip_with(a, b, lambda x, y: (x + y) % MODULUS)


def minus(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x - y, F.lit(MODULUS)))


def written(vector: Column) -> Column:
    """A fingerprint as text, eight hexadecimal digits for each component."""
    return F.lower(F.array_join(F.transform(vector, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """How much two documents have in common, from 0 to 1, estimated with a
    standard error of about 0.1. Equal fingerprints give exactly 1; a document
    without words is like nothing else."""
    def votes(vector: Column) -> Column:
        runs = vector[IDENTITY]
        return F.transform(F.slice(vector, IDENTITY + 2, BITS), lambda x: (2 * x - runs).cast("double"))

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)
    both = F.transform(F.array(F.struct(votes(a).alias("a"), votes(b).alias("b"))), lambda v: F.coalesce(F.try_divide(
        product(v["a"], v["b"]), F.sqrt(product(v["a"], v["a"]) * product(v["b"], v["b"]))), F.lit(0.0)))
    return F.when(a == b, 1.0).otherwise(F.least(F.greatest(both[0], F.lit(0.0)), F.lit(1.0)))


def _stretches(places: DataFrame, stretches: int) -> tuple[Bucketizer, Column]:
    """Cut the range of ``place`` into about that many stretches of similar size."""
    parts = min(stretches, QUANTILES)
    found = places.agg(F.percentile_approx("place", [i / parts for i in range(parts + 1)], 20 * QUANTILES)).first()[0] or [0.0]
    cuts = sorted(set(found))
    finer = -(-stretches // parts)
    bounds = F.array(*map(F.lit, [cuts[0], *cuts, cuts[-1]]))
    at = F.col("interval").cast("int")
    part = F.floor(F.try_divide(F.col("place") - bounds[at], bounds[at + 1] - bounds[at]) * finer)
    return (Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="place", outputCol="interval"),
            at * finer + F.greatest(F.least(F.coalesce(part, F.lit(0)), F.lit(finer - 1)), F.lit(0)))


def with_next(docs: DataFrame) -> DataFrame:
    """``stretch, at, guest, doc_id, text, next_text``: every document beside the
    next one in descending ``doc_id`` order, the first one following the last.

    Null ids come last, rows with equal ids in an order that their texts decide.
    Each row is shuffled once, to its stretch of the order. The first document of
    each stretch also visits the one before as a ``guest``, a row to be dropped
    in the end, so that the last one there has a neighbour too.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("mark", F.xxhash64("text"))
    ids = save(docs.select("doc_id", "mark", F.octet_length("text").alias("size")), "ids")
    least, size = ids.agg(F.coalesce(F.min("doc_id"), F.lit(0)), F.coalesce(F.sum("size"), F.lit(0))).first()
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(float(least) - 2)) + F.col("mark") / F.lit(2.0**64) + 0.5
    ids = ids.withColumn("place", place)
    intervals, stretch = _stretches(ids, STRETCHES + size // TOGETHER)
    place_in = lambda rows: intervals.transform(rows).withColumn("stretch", stretch).drop("interval")

    heads = place_in(ids).groupBy("stretch").agg(F.max(F.struct("place", "doc_id", "mark")).alias("head"))
    host = F.coalesce(F.lead("stretch").over(Window.orderBy("stretch")), F.min("stretch").over(Window.partitionBy()))
    heads = save(heads.select("head.place", "head.mark", host.alias("host")), "heads")
    rows = (place_in(docs.withColumn("place", place)).join(small_side(heads), ["place", "mark"], "left")
            .select("doc_id", "text", "mark", F.posexplode(F.array_compact(F.array("stretch", "host"))).alias("guest", "stretch")))
    order = Window.partitionBy("stretch").orderBy("guest", F.desc_nulls_last("doc_id"), F.desc("mark"))
    return rows.select("stretch", F.row_number().over(order).alias("at"), (F.col("guest") == 1).alias("guest"), "doc_id", "text",
                       F.coalesce(F.lead("text").over(order), F.lit("")).alias("next_text"))


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """What an edit does to the fingerprint of every row of ``docs``: ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.

    The edit replaces the last third of a text (rounded down, in characters) with
    the beginning of the next document's, as long or all of it. The new fingerprint
    comes from the old one: paragraphs before the cut are hashed once, those behind
    it are taken off and the new ones added. ``near_edited`` and ``near_next`` say
    how much a document has in common with its edited text and with the next document.

    Null texts count as empty. Repeated rows are documents like all others and follow
    each other. A single document is its own next one. Other columns are ignored.
    """
    n = F.length("text")
    kept = F.left("text", n - F.floor(n / 3).cast("int"))
    open_end = F.substring_index(F.col("kept"), "\n", -1)
    before = F.length("kept") - F.length(open_end)
    rows = (with_next(docs).withColumns({"n_chars": n.cast("long"), "kept": kept})
            .withColumn("added", F.concat("kept", F.left("next_text", F.length("text") - F.length("kept"))))
            .withColumn("edited_sha256", F.sha2("added", 256)))
    keys = ["stretch", "at", "guest", "doc_id", "n_chars", "edited_sha256"]
    part = lambda name, text: F.struct(F.lit(name).alias("part"), text.alias("text"))
    parts = rows.select(*keys, F.inline(F.array_compact(F.array(
        F.when(before > 0, part("same", F.left("kept", before - 1))),
        part("old", F.substr("text", before + 1)),
        F.when(~F.col("guest"), part("new", F.substr("added", before + 1)))))))
    found = fingerprints(parts, [*keys, "part"]).groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("part", "vector"))).alias("of"))
    same = F.coalesce(F.col("of")["same"], nothing())
    found = found.select(*keys, plus(same, F.col("of")["old"]).alias("vector"), F.col("of")["old"].alias("old"), F.col("of")["new"].alias("new"))
    found = found.select(*keys, "vector", plus(minus(F.col("vector"), F.col("old")), F.col("new")).alias("edited"),
                         F.lead("vector").over(Window.partitionBy("stretch").orderBy("at")).alias("next")).where("not guest")
    return found.select("doc_id", "n_chars", "edited_sha256", written(F.col("vector")).alias("fingerprint"), written(F.col("edited")).alias("edited_fingerprint"),
                        likeness(F.col("vector"), F.col("edited")).alias("near_edited"), likeness(F.col("vector"), F.col("next")).alias("near_next"))
