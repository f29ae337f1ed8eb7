"""Chat formatting: one training example for each reply."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>\n"
#: Characters of examples that a task hands on at a time.
_BATCH = 16_000_000


def escape(text: str) -> str:
    """``text`` without ``<|``: a backslash goes between the two characters,
    and one more where backslashes are there already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def write_turn(role: str, text: str) -> str:
    """A turn in the template; a line break in a role is written as ``\\n``."""
    role = role.replace("\\", "\\\\").replace("\n", "\\n")
    return f"{START}{escape(role)}\n{escape(text)}{END}"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn in a formatted conversation."""
    turns = []
    for part in formatted.split(END)[:-1]:
        role, _, text = part.removeprefix(START).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


def expand_replies(turns: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One example for every reply, with all turns before it as its context.

    Returns (``conv_id``, ``example``, ``text``, ``train_from``, ``train_to``,
    ``whole``).  Examples of a conversation count from 0.  Only the characters
    from ``train_from`` up to ``train_to`` are to be learned: the text of the
    last turn.  Turns after the last reply, or a conversation without one,
    give a further example with nothing to learn, so that no turn is lost.
    ``whole`` marks the example that holds all turns.

    Turns are in the order of ``turn``, nulls first; turns with equal numbers
    in that of role and text.  Null roles and texts are empty.  Rows with a
    null id form one conversation.  Repeated rows are repeated turns.

    A task reads a conversation's turns one by one and holds the context so
    far, never all examples.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, context, example, open_turns = None, "", 0, False
        held, size = [], 0
        pending = None  # the last example; whether it is whole shows with the next row

        def finish():
            nonlocal pending
            out = []
            if open_turns:
                if pending:
                    out.append((*pending, False))
                out.append((current[0], example, context, len(context), len(context), True))
            elif pending:
                out.append((*pending, True))
            pending = None
            return out

        for batch in batches:
            batch = batch.astype(object).where(batch.notna(), None)
            for key, who, said in zip(batch[conv_id], batch[role], batch[text]):
                if current is None or current[0] != key:
                    if current is not None:
                        done = finish()
                        held += done
                        size += sum(len(example[2]) for example in done)
                    current, context, example, open_turns = (key,), "", 0, False
                who, said = who or "", said or ""
                context += write_turn(who, said)
                if who == trained_role:
                    if pending:
                        held.append((*pending, False))
                        size += len(pending[2])
                    to = len(context) - len(END)
                    pending = (key, example, context, to - len(escape(said)), to)
                    example += 1
                open_turns = who != trained_role
                if size > _BATCH:
                    yield pd.DataFrame(held, columns=names)
                    held, size = [], 0
        if current is not None:
            held += finish()
        yield pd.DataFrame(held, columns=names)

    names = [conv_id, "example", "text", "train_from", "train_to", "whole"]
    id_type = turns.schema[conv_id].dataType.simpleString()
    return (turns.select(conv_id, turn, role, text).repartition(conv_id)
            .sortWithinPartitions(conv_id, turn, role, text)
            .mapInPandas(run, f"{conv_id} {id_type}, example int, text string, train_from long, train_to long, "
                              "whole boolean"))
