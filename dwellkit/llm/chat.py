"""Conversations rendered as training text that can be read back exactly.

One turn is ``### role: text</turn>`` and a line feed. A rendered turn is
parsed again at once; where the parser does not give back the same role and
text, the text's control strings are escaped with a backslash and the turn is
checked again. A control string is escaped if an odd number of backslashes
stands before it; backslashes directly before a control string are doubled.
Turns are rendered one by one, so no conversation has to fit in memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>"
_HEADER = re.compile(r"### ([^\s:]*): ")
# A run of backslashes is only tried from its start, so that long runs stay cheap.
_CONTROL = re.compile(r"(?<!\\)(\\*+)(### |</turn>)")
_ESCAPABLE = re.compile(r"(?<!\\)(\\*+)(### |</turn>|\Z)")


def _escape(text: str) -> str:
    return _ESCAPABLE.sub(lambda m: m[1] * 2 + "\\" * bool(m[2]) + m[2], text)


def _unescape(body: str) -> str:
    if "\\" not in body:
        return body
    return _ESCAPABLE.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], body)


def parse_turns(rendered: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn; ValueError if the text breaks the grammar."""
    at = 0
    while at < len(rendered):
        header = _HEADER.match(rendered, at)
        if not header:
            raise ValueError(f"no turn starts at {at}")
        end = next((m for m in _CONTROL.finditer(rendered, header.end()) if len(m[1]) % 2 == 0), None)
        if end is None or end[2] != CLOSE or rendered[end.end() : end.end() + 1] != "\n":
            raise ValueError(f"the turn at {at} does not end")
        yield unquote(header[1], errors="surrogatepass"), _unescape(rendered[header.end() : end.start(2)])
        at = end.end() + 1


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The rendered turn, and where its text starts and ends in it."""
    head = f"{OPEN}{quote(role, safe='', errors='surrogatepass')}: "
    for body in (text, _escape(text)):
        turn = f"{head}{body}{CLOSE}\n"
        try:
            if list(parse_turns(turn)) == [(role, text)]:
                return turn, len(head), len(head) + len(body)
        except ValueError:
            pass
    raise AssertionError("an escaped turn must read back as it was")


def format_turns(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """All columns of ``turns`` (``conv_id, turn, role, text``) and

    - ``formatted``: the rendered turn; a conversation is its turns' strings
      in order of ``turn``;
    - ``loss_from``, ``loss_to``: the characters of ``formatted`` that count
      for the loss: the text of turns by ``trained_role``, else null.

    A null role or text counts as empty. Columns already named so are replaced.
    """

    @F.pandas_udf("formatted string, loss_from int, loss_to int")
    def render(role: pd.Series, text: pd.Series) -> pd.DataFrame:
        rows = [render_turn(r or "", t or "") for r, t in zip(role, text)]
        return pd.DataFrame(rows, columns=["formatted", "loss_from", "loss_to"])

    out = turns.withColumn("formatted", render(F.col("role"), F.col("text")))
    trained = F.col("role") == trained_role
    out = out.withColumn("loss_from", F.when(trained, F.col("formatted.loss_from")))
    out = out.withColumn("loss_to", F.when(trained, F.col("formatted.loss_to")))
    return out.withColumn("formatted", F.col("formatted.formatted"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted turns back and sum each conversation up in one row:
    ``conv_id, n_turns, turns_sha256`` (role, line feed, text, line feed of
    every turn), ``loss_chars, loss_sha256`` (all text under the loss mask)
    and ``formatted_chars``.

    Turns are read in order of ``turn`` (nulls first), and of their strings
    where that repeats. They stream through the task, which holds one batch
    and two running digests, however long the conversation is.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None

        def row() -> list:
            return [key[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]]

        columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        for batch in batches:
            done = []
            for conv, text, start, end in zip(batch["conv_id"], batch["formatted"], batch["loss_from"], batch["loss_to"]):
                new = (None if pd.isna(conv) else int(conv),)
                if new != key:
                    if key is not None:
                        done.append(row())
                    key, state = new, [0, sha256(), 0, sha256(), 0]
                for role, said in parse_turns(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                if not pd.isna(start):
                    masked = _unescape(text[int(start) : int(end)])
                    state[2] += len(masked)
                    state[3].update(masked.encode("utf-8", "surrogatepass"))
                state[4] += len(text)
            yield pd.DataFrame(done, columns=columns).astype({"conv_id": "Int64"})
        if key is not None:
            yield pd.DataFrame([row()], columns=columns).astype({"conv_id": "Int64"})

    ordered = formatted.select("conv_id", "turn", "formatted", "loss_from", "loss_to")
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInPandas(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
