"""Training text from conversations, checked by reading it back.

The grammar of the rendered text is

    conversation := turn*
    turn         := "### " role "\\n" text "\\n</turn>\\n"

The header mark and the end mark steer the model, so neither may come from a
text. Every turn is rendered, parsed again and compared with its source; if the
two differ, the marks inside the text are escaped and the turn is rendered
anew, until it reads back unchanged. An escape is a backslash before a mark and
any backslashes that already precede it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAD, END = "### ", "</turn>"
_MARK = re.compile(r"(\\*)(### |</turn>)")
_ESCAPED = re.compile(r"\\(\\*(?:### |</turn>))")
#: Roles whose texts the model learns to write.
LEARNT = ("assistant",)


def _marks(rendered: str, at: int) -> Iterator[tuple[str, int]]:
    """Unescaped marks from a position on, with their places."""
    return ((m[2], m.start()) for m in _MARK.finditer(rendered, at) if not m[1])


def parse(rendered: str) -> list[tuple[str, str, int, int]]:
    """``role, text, start, end`` of every turn; the offsets are those of the
    text as it stands in ``rendered``. Raises ValueError on any other input."""
    turns, at = [], 0
    while at < len(rendered):
        line = rendered.find("\n", at)
        if not rendered.startswith(HEAD, at) or line < 0:
            raise ValueError(f"no turn starts at {at}")
        mark, place = next(_marks(rendered, line + 1), ("", 0))
        if mark != END or rendered[place - 1] != "\n" or place - 1 < line + 1 or rendered[place + len(END):][:1] != "\n":
            raise ValueError(f"the turn at {at} has no end")
        role = re.sub(r"\\(.)", lambda m: {"n": "\n"}.get(m[1], m[1]), rendered[at + len(HEAD):line])
        turns.append((role, _ESCAPED.sub(r"\1", rendered[line + 1:place - 1]), line + 1, place - 1))
        at = place + len(END) + 1
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """One turn, and where its text stands in it."""
    title, body = role.replace("\\", "\\\\").replace("\n", "\\n"), text
    for _ in range(2):
        rendered = f"{HEAD}{title}\n{body}\n{END}\n"
        try:
            turns = parse(rendered)
        except ValueError:
            turns = []
        if [t[:2] for t in turns] == [(role, text)]:
            return rendered, turns[0][2], turns[0][3]
        body = _MARK.sub(r"\\\1\2", text)
    raise ValueError("a turn does not read back as it was")


def format_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, formatted, loss_start, loss_end`` for every row.

    The ``formatted`` texts of a conversation, joined in order of ``turn``, are
    its training text. The loss mask covers the characters from ``loss_start``
    to ``loss_end``: the text of an assistant's turn, nothing of any other.
    Null roles and texts count as empty. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [render(r, t) for r, t in zip(batch["role"].to_pylist(), batch["text"].to_pylist())]
            learnt = [r in LEARNT for r in batch["role"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] if y else 0 for x, y in zip(found, learnt)], pa.int64()),
                 pa.array([x[2] if y else 0 for x, y in zip(found, learnt)], pa.int64())],
                [*batch.schema.names, "formatted", "loss_start", "loss_end"])
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    return conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), empty("role"), empty("text")).mapInArrow(
        run, "conv_id long, turn long, role string, text string, formatted string, loss_start long, loss_end long")


def chat_digest(formatted: DataFrame) -> DataFrame:
    """``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``,
    read back from ``formatted`` alone.

    Turns are taken in order of ``turn``, then of the formatted text; a null
    ``conv_id`` is a conversation of its own. A digest of a sequence can only
    be made in order, so each conversation passes through one task, but as a
    stream: the task holds one batch of turns, however long the conversation.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, n, chars, loss_chars, turns, loss = None, 0, 0, 0, hashlib.sha256(), hashlib.sha256()

        def done() -> list:
            return [now, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]

        for batch in batches:
            rows = []
            for conv, text, start, end in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if n and conv != now:
                    rows.append(done())
                    n, chars, loss_chars, turns, loss = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                now, n, chars = conv, n + 1, chars + len(text)
                for role, said, first, last in parse(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    if (first, last) == (start, end):
                        loss_chars += len(said)
                        loss.update(said.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=schema)
        if n:
            yield pa.RecordBatch.from_pylist([dict(zip(names, done()))], schema=schema)

    schema = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()])))
    return (formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
