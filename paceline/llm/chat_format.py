"""Format conversations for training, assembled at the level of tokens.

Every text is encoded by itself, and reserved ids, which no text can produce,
are spliced in around it. The loss mask follows from prefix sums over those
ids. The readable form writes reserved ids as control strings; where a text
contains such a string, or the escape character, it is escaped, so that the
readable form can be taken apart again as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paceline.llm.batches import slices

# Openings by role, the opening of a turn with any other role (which it names), and the end.
ROLES = ["system", "user", "assistant"]
CONTROLS = ["### System: ", "### User: ", "### Assistant: ", "### Role: ", "### Says: ", " </turn>\n"]
SYSTEM, USER, ASSISTANT, OTHER, SAYS, END = range(6)
MARKS = [c.strip() for c in CONTROLS]
ESCAPE = "\\"
TO_ESCAPE = re.compile("|".join(map(re.escape, [ESCAPE, *MARKS])))
ESCAPED = re.compile(re.escape(ESCAPE) + "(" + TO_ESCAPE.pattern + ")")


def escape(text: str) -> str:
    return TO_ESCAPE.sub(lambda m: ESCAPE + m[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


@lru_cache(maxsize=2)
def loaded(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def assemble(tokenizer: Tokenizer, roles: list[str], texts: list[str]) -> list[np.ndarray]:
    """Token ids of every turn: opening, text, end."""
    base = tokenizer.get_vocab_size()
    encoded = tokenizer.encode_batch_fast([escape(t) for t in texts], add_special_tokens=False)
    named = {r: tokenizer.encode(escape(r), add_special_tokens=False).ids for r in set(roles) - set(ROLES)}
    turns = []
    for role, text in zip(roles, encoded):
        opening = [base + OTHER, *named[role], base + SAYS] if role in named else [base + ROLES.index(role)]
        turns.append(np.array([*opening, *text.ids, base + END], np.int32))
    return turns


def loss_mask(ids: np.ndarray, base: int) -> np.ndarray:
    """True for the tokens of assistant texts, without the reserved ids around them."""
    opens = np.cumsum(ids == base + ASSISTANT)
    # Each end closes the openings before it; what was open at the last end no longer counts.
    closed = np.maximum.accumulate(np.where(ids == base + END, opens, 0))
    return (opens > closed) & (ids < base)


def read_back(tokenizer: Tokenizer, ids: np.ndarray) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    base = tokenizer.get_vocab_size()
    marks = np.flatnonzero(ids >= base)
    pieces = tokenizer.decode_batch(
        [ids[a + 1 : b].tolist() for a, b in zip(marks, marks[1:])], skip_special_tokens=False
    )
    turns: list[tuple[str, str]] = []
    role = ""
    for mark, piece in zip(ids[marks] - base, pieces):
        if mark == OTHER:
            role = unescape(piece)
        elif mark != END:
            turns.append((role if mark == SAYS else ROLES[mark], unescape(piece)))
    return turns


def readable(tokenizer: Tokenizer, ids: np.ndarray) -> str:
    """The formatted conversation as text."""
    base = tokenizer.get_vocab_size()
    marks = np.flatnonzero(ids >= base)
    pieces = tokenizer.decode_batch(
        [ids[a + 1 : b].tolist() for a, b in zip(marks, [*marks[1:], len(ids)])], skip_special_tokens=False
    )
    return "".join(CONTROLS[m] + p for m, p in zip(ids[marks] - base, pieces))


def format_conversations(turns: DataFrame, definition: str) -> DataFrame:
    """conv_id, ids (array of int) and mask (array of boolean), one row a conversation.

    Turns follow in the order of ``turn`` (nulls first), equal ones in the order
    of their tokens, so repeated rows all appear. A null text or role is empty.
    Any role may occur; only ``assistant`` texts are under the mask.
    """

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        tokenizer = loaded(definition)
        for roles, texts in slices(batches):
            yield pd.Series(assemble(tokenizer, list(roles), list(texts)), dtype=object)

    @F.pandas_udf("array<boolean>")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        base = loaded(definition).get_vocab_size()
        for rows in slices(batches):
            yield pd.Series([loss_mask(ids, base) for ids in rows], dtype=object)

    filled = lambda c: F.coalesce(F.col(c), F.lit(""))
    encoded = turns.select("conv_id", "turn", encode(filled("role"), filled("text")).alias("ids"))
    in_order = F.sort_array(F.collect_list(F.struct("turn", "ids")))
    return (
        encoded.groupBy("conv_id")
        .agg(F.flatten(F.transform(in_order, lambda t: t["ids"])).alias("ids"))
        .withColumn("mask", mask("ids"))
    )


def conversation_digests(formatted: DataFrame, definition: str) -> DataFrame:
    """What a reader finds in formatted conversations: turns, text under the mask, sizes.

    conv_id, n_turns, turns_sha256 (role, newline, text, newline for each turn),
    loss_chars and loss_sha256 (the unescaped text under the mask) and
    formatted_chars (of the readable form).
    """

    @F.pandas_udf("n_turns bigint, turns string, loss string, formatted_chars bigint")
    def read(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        tokenizer = loaded(definition)
        for all_ids, masks in slices(batches):
            rows = []
            for ids, mask in zip(all_ids, masks):
                turns = read_back(tokenizer, ids)
                inside = np.flatnonzero(np.diff(mask, prepend=False, append=False))
                learnt = tokenizer.decode_batch(
                    [ids[a:b].tolist() for a, b in zip(inside[::2], inside[1::2])], skip_special_tokens=False
                )
                rows.append(
                    (
                        len(turns),
                        "".join(f"{role}\n{text}\n" for role, text in turns),
                        "".join(map(unescape, learnt)),
                        len(readable(tokenizer, ids)),
                    )
                )
            yield pd.DataFrame(rows, columns=["n_turns", "turns", "loss", "formatted_chars"])

    return formatted.select("conv_id", read("ids", "mask").alias("r")).select(
        "conv_id",
        "r.n_turns",
        F.sha2("r.turns", 256).alias("turns_sha256"),
        F.length("r.loss").cast("long").alias("loss_chars"),
        F.sha2("r.loss", 256).alias("loss_sha256"),
        "r.formatted_chars",
    )
