"""Personal data: four exact kinds, and further spans that a model selects.

Built from DataFrame functions and Spark's own gradient-boosted trees, so no
Python runs on the executors. Patterns for emails, IP addresses, payment cards
and phone numbers are always redacted. Two wide generators propose further
spans, which may overlap: opaque runs of characters with a digit, and groups of
digits, both as whole runs and as the single phone and card numbers within a
run. They read the text without the spans of the exact kinds, so that a number
beside an IP address is proposed by itself. Boosted trees score each by its
format and by what stands before it, and those above a calibrated threshold are
redacted as well.

The trees learn from spans whose nature is certain: those that a base kind
covers, that follow a word such as ``password``, or that start like a known
kind of access key count as private, all others don't.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.llm.tables import save

#: Possessive forms of the patterns. \\G lets an email start where the last one ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character without which a pattern can't match; most texts lack it.
NEEDS = {"email": "@", "phone": "+"}
GENERATORS = {
    "secret": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{8,}+",
    "number": r"(?<![0-9])[0-9](?:[\x20().-]{0,2}[0-9]){6,}+",
}
#: Single numbers that further digits precede or follow in a run, so that the
#: run as a whole looks like neither. They may overlap.
LONG_RUN = r"[0-9](?:[\x20().-]{0,2}[0-9]){10}"
_PHONES = (r"(?:[0-9]{1,3}[\x20.-]?\(?)?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}",
           r"(?:[0-9]{2,3}[\x20.-])?[0-9]{1,2}(?:[\x20.-][0-9]{2}){4}",
           r"(?:[0-9]{1,3}[\x20.-])?[0-9]{2,4}(?:[\x20.-][0-9]{3,4}){2}")
_CARDS = tuple(rf"[0-9](?:[\x20-]?[0-9]){{{n - 1}}}" for n in range(16, 20))
WITHIN_RUN = [(kind, rf"(?<![0-9])(?=({one})(?![0-9]))(?:(?<=[0-9][\x20().-]{{1,2}})|(?={one}[\x20().-]{{1,2}}[0-9]))")
              for kind, shapes in (("phone", _PHONES), ("card", _CARDS)) for one in shapes]
#: Stands for each character that an exact kind covers; no pattern matches it.
COVER = "\0"
#: Words that name a secret before its value, and prefixes of access keys.
NAMED = r"(?i)(?:password|passwd|pwd|secret|token|api[_-]?key)[\x20]*[=:][\x20]*[\"']?$"
KEY_PREFIXES = r"^(?:AKIA|ASIA|ghp_|gho_|sk_live_|xoxb-|xoxp-)"
CONTEXT = 24
#: Spans that are worked through together. Arrays grow by the block and texts are
#: cut by the block, so the work grows with the number of spans, not its square.
BLOCK = 256

#: Labelled spans that the trees learn from; half of them set the threshold.
SAMPLE = 40_000
PRECISION = 0.95
TREES, DEPTH = 8, 3

Span = "array<struct<start int, end int, value string, before string>>"


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed only once."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """``items`` in arrays of up to :data:`BLOCK`."""
    return _with(items, lambda x: F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.size(x) / BLOCK).cast("int") - 1, F.lit(0))), lambda i: F.slice(x, i * BLOCK + 1, BLOCK)))


def _walk(items: Column, begin: int, kind: str, step, finish, context=None) -> Column:
    """``finish(at, found)`` after going along ``items`` with a running position.
    ``step(at, item, context)`` gives the next position and an array of findings of
    type ``kind``; ``context(at, block)`` is computed once for each block."""
    context = context or (lambda at, block: F.lit(0))

    def block(done: Column, part: Column) -> Column:
        def inner(c: Column) -> Column:
            def one(state: Column, x: Column) -> Column:
                at, found = step(state["at"], x, c)
                return F.struct(at.alias("at"), F.concat(state["found"], found).alias("found"))
            return F.aggregate(part, F.struct(done["at"].alias("at"), F.array().cast(kind).alias("found")), one)
        return _with(_with(context(done["at"], part), inner), lambda r: F.struct(
            r["at"].alias("at"), F.concat(done["found"], F.array(r["found"])).alias("found")))
    start = F.struct(F.lit(begin).alias("at"), F.array().cast(f"array<{kind}>").alias("found"))
    return F.aggregate(_blocks(items), start, block, lambda done: finish(done["at"], F.flatten(done["found"])))


def find(text: Column, pattern: str, overlapping: bool = False) -> Column:
    """Leftmost, non-overlapping matches with their code-point offsets: the
    gaps between matches and the matches themselves are laid end to end.

    An ``overlapping`` pattern matches no characters but looks ahead at its
    first group, the value. A space before the text keeps the first gap, which
    ``split`` leaves out if it is empty.
    """
    text = F.concat(F.lit(" "), text) if overlapping else text
    value, gap = F.regexp_extract_all(text, F.lit(pattern), F.lit(int(overlapping))), F.split(text, pattern, -1)

    def step(at: Column, x: Column, _) -> tuple[Column, Column]:
        start = at + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), F.right(x["gap"], F.lit(CONTEXT)).alias("before"))
        return start if overlapping else end, F.when(x["value"].isNotNull(), F.array(span)).otherwise(F.array().cast(Span))
    return _walk(F.arrays_zip(gap.alias("gap"), value.alias("value")), -int(overlapping), Span, step, lambda at, found: found)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def base_spans(text: Column, kind: str) -> Column:
    """The spans of one of the exact kinds."""
    needed = F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else text.rlike(PATTERNS[kind])
    return F.when(needed, F.filter(find(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))).otherwise(F.array().cast(Span))


def candidates(text: Column, generator: str) -> Column:
    """The spans that a generator proposes."""
    none = F.array().cast(Span)
    spans = F.when(text.rlike("[0-9]"), find(text, GENERATORS[generator])).otherwise(none)
    if generator != "number":
        return spans

    def single(kind: str, pattern: str) -> Column:
        return F.filter(find(text, pattern, overlapping=True), lambda s: _valid(kind, s["value"]))
    within = F.array_distinct(F.concat(*(single(*x) for x in WITHIN_RUN)))
    return F.concat(spans, F.when(text.rlike(LONG_RUN), within).otherwise(none))


def replaced(text: Column, spans: Column, mark) -> Column:
    """``text`` with ``mark(span, start)`` in place of each of the sorted
    ``spans``; ``start`` is later than the span's if an earlier one overlaps."""
    def step(at: Column, s: Column, c: Column) -> tuple[Column, Column]:
        start, covered = F.greatest(s["start"], at), s["end"] <= at
        gap = F.substring(c["text"], at - c["from"] + 1, start - at)
        return F.greatest(s["end"], at), F.when(covered, F.array().cast("array<string>")).otherwise(F.array(gap, mark(s, start)))

    def before_last(at: Column, block: Column) -> Column:
        return F.struct(at.alias("from"), F.substring(text, at + 1, F.greatest(F.try_element_at(block, F.lit(-1))["start"] - at, F.lit(0))).alias("text"))
    return _walk(spans, 0, "array<string>", step, lambda at, parts: F.concat(
        F.array_join(parts, ""), F.substring(text, at + 1, F.length(text))), before_last)


def with_base_spans(rows: DataFrame) -> DataFrame:
    """``rows`` with the spans of each exact kind, all of them as ``covered``,
    and as ``open`` the text in which :data:`COVER` hides them."""
    rows = rows.select("*", *(base_spans(F.col("text"), k).alias(k) for k in PATTERNS)).withColumn("covered", F.array_sort(F.concat(*PATTERNS)))
    hidden = replaced(F.col("text"), F.col("covered"), lambda s, start: F.repeat(F.lit(COVER), s["end"] - start))
    return rows.withColumn("open", F.when(F.size("covered") > 0, hidden).otherwise(F.col("text")))


def touching(spans: Column, hidden: Column) -> Column:
    """Those of ``spans`` that are partly covered in the ``hidden`` text."""
    def some(part: Column) -> Column:
        first, last = F.array_min(part["start"]), F.array_max(part["end"])
        stretch = F.struct(first.alias("from"), F.substring(hidden, first + 1, last - first).alias("text"))
        return _with(stretch, lambda c: F.filter(part, lambda s: F.contains(F.substring(c["text"], s["start"] - c["from"] + 1, s["end"] - s["start"]), F.lit(COVER))))
    return F.flatten(F.transform(_blocks(spans), some))


def span_table(docs: DataFrame, keep: Column | None = None) -> DataFrame:
    """``keep`` (``doc_id`` by default) with one array of spans per kind and
    generator. Spans with ``known`` touch one of an exact kind and only serve to
    learn from; the others lie in the rest of the text."""
    keep = F.col("doc_id").cast("long").alias("doc_id") if keep is None else keep
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(keep, text.alias("text"))
    found = with_base_spans(rows)

    def proposed(generator: str) -> Column:
        label = lambda spans, known: F.transform(spans, lambda s: s.withField("known", F.lit(known)))
        free = label(candidates(F.col("open"), generator), False)
        known = label(touching(candidates(F.col("text"), generator), F.col("open")), True)
        return F.when(F.size("covered") > 0, F.concat(known, free)).otherwise(free)
    return found.select(rows.columns[0], *PATTERNS, *(proposed(g).alias(g) for g in GENERATORS))


def features(span: Column) -> dict[str, Column]:
    """Format and context of a proposed span."""
    value, n = span["value"], F.length(span["value"])
    share = lambda members: F.regexp_count(value, F.lit(members)) / n
    return {"length": n.cast("double"), "digits": share("[0-9]"), "capitals": share("[A-Z]"), "vowels": share("[aeiouAEIOU]"),
            "marks": share("[^A-Za-z0-9]"), "changes": F.regexp_count(value, F.lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")) / n,
            "assigned": span["before"].rlike("[=:]\\s*[\"']?$").cast("double"), "signed": span["before"].rlike("[+#$]$").cast("double")}


@dataclass
class SpanModel:
    """Boosted trees as nested conditions, and the least score to redact."""
    trees: list[tuple[float, object]]
    threshold: float

    def selects(self, span: Column) -> Column:
        if not self.trees:
            return F.lit(False)
        values = list(features(span).values())

        def grow(node) -> Column:
            if node.numDescendants() == 0:
                return F.lit(node.prediction())
            split = node.split()
            return F.when(values[split.featureIndex()] <= split.threshold(), grow(node.leftChild())).otherwise(grow(node.rightChild()))
        margin = sum((F.lit(weight) * grow(root) for weight, root in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin)) >= self.threshold


def fit(spans: DataFrame) -> SpanModel:
    """Learn from the proposed spans of a table made by :func:`span_table`.
    Without spans of both labels nothing is selected."""
    one = spans.select(F.explode(F.concat(*GENERATORS)).alias("s"))
    private = F.col("s.known") | F.col("s.before").rlike(NAMED) | F.col("s.value").rlike(KEY_PREFIXES)
    rows = one.select(private.cast("double").alias("label"), F.pmod(F.xxhash64("s.value"), F.lit(1 << 30)).alias("draw"),
                      *(c.alias(n) for n, c in features(F.col("s")).items()))
    n = rows.count()
    rows = save(rows.where(F.col("draw") < (1 << 30) * min(1.0, SAMPLE / max(n, 1))), "labelled-spans")
    learn = rows.where("draw % 2 = 0")
    if learn.select("label").distinct().count() < 2:
        return SpanModel([], 1.0)
    vector = VectorAssembler(inputCols=list(features(F.col("s"))), outputCol="features")
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(vector.transform(learn))
    scored = model.transform(vector.transform(rows.where("draw % 2 = 1")))
    level = F.floor(vector_to_array("probability")[1] * 100).cast("int")
    right = wrong = 0
    threshold = 0.99
    for r in scored.groupBy(level.alias("level")).agg(F.sum("label").alias("yes"), F.count("*").alias("n")).orderBy(F.desc("level")).collect():
        right, wrong = right + r["yes"], wrong + r["n"] - r["yes"]
        if right >= PRECISION * (right + wrong):
            threshold = r["level"] / 100
    return SpanModel([(w, t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees)], max(threshold, 0.5))


def selected(model: SpanModel, generator: str) -> Column:
    """Proposed spans outside those of the exact kinds that the model redacts."""
    return F.filter(F.col(generator), lambda s: ~s["known"] & model.selects(s))


def private_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and one array of spans for each of ``email``, ``ip``,
    ``card``, ``phone``, ``secret`` and ``number``, for every row of ``docs``.

    Offsets count code points and exclude the end. Null and empty texts have
    no spans. Other columns are ignored.
    """
    spans = save(span_table(docs), "spans")
    model = fit(spans)
    return spans.select("doc_id", *PATTERNS, *(selected(model, g).alias(g) for g in GENERATORS))


def span_digest(spans: DataFrame) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``."""
    def places(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    def written(kinds) -> Column:
        return F.array_join(F.concat(*map(places, kinds)), ",")
    return spans.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS),
                        F.sha2(written(PATTERNS), 256).alias("base_sha256"), written([*PATTERNS, *GENERATORS]).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every private span of ``text`` replaced by its kind in
    brackets. Each text is searched once and saved with its spans. Texts without such spans, null ones included, stay as they are,
    and so do all other columns."""
    spans = save(span_table(docs, F.struct("*").alias("row")), "spans")
    model = fit(spans)
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    spans = spans.select("row", text.alias("text"), *PATTERNS, *(selected(model, g).alias(g) for g in GENERATORS))

    def marks(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            s["start"].alias("start"), (-s["end"]).alias("longest"), s["end"].alias("end"), F.lit(f"[{kind.upper()}]").alias("mark")))
    marked = F.array_sort(F.concat(*map(marks, [*PATTERNS, *GENERATORS])))
    cleaned = replaced(F.col("text"), F.col("marked"), lambda s, start: s["mark"])
    out = spans.select("row", "text", marked.alias("marked")).withColumn("clean", F.when(F.size("marked") > 0, cleaned))
    return out.select(*(F.coalesce(F.col("clean"), F.col("row.text")).alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
