"""Conversations as training text, with a loss mask on the tokens of the assistant's words.

A conversation is rendered as a whole, ``<|im_start|>role<|im_sep|>text<|im_end|>``
for each turn, and encoded once.  The character spans of the assistant's texts are
sorted, so each token finds by binary search the span it might lie in.  The
markers are tokens of their own, so no token crosses a text's edge.

Texts cannot imitate markers: each ``<|`` in them gets a backslash between its two
characters, and one more where there are some already.  Reading takes one away.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)
TOKENIZER_FILE = "byte_bpe_50k.json"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str]], learn_from: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and the spans in it of the texts to learn."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{MIDDLE}", escape(text)
        if role == learn_from and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def inside(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens, given by their character offsets, overlap one of the sorted spans."""
    if not spans:
        return np.zeros(len(starts), bool)
    first, last = np.array(spans).T
    at = np.searchsorted(last, starts, side="right")
    return (at < len(spans)) & (first[np.minimum(at, len(spans) - 1)] < ends)


def _encoded(tokenizer_json: str, learn_from: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, processors

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # a token's span includes its blanks
        tokenizer.add_special_tokens([START, MIDDLE, END])
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rendered = [render([(t["role"] or "", t["text"] or "") for t in turns], learn_from)
                            for turns in part.column(1).to_pylist()]
                rows = []
                for (_, spans), e in zip(rendered, tokenizer.encode_batch([t for t, _ in rendered],
                                                                          add_special_tokens=False)):
                    offsets = np.array(e.offsets, np.int32).reshape(-1, 2)
                    rows.append((e.ids, offsets[:, 0], offsets[:, 1], inside(offsets[:, 0], offsets[:, 1], spans)))
                ids, starts, ends, loss = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([t for t, _ in rendered], pa.string()),
                     *(pa.array(x, pa.list_(pa.int32())) for x in (ids, starts, ends)),
                     pa.array(loss, pa.list_(pa.bool_()))],
                    names=["id", "formatted", "tokens", "starts", "ends", "loss"])
    return run


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", learn_from: str = "assistant",
                         tokenizer: str | None = None) -> DataFrame:
    """One row per conversation: ``(id, formatted, tokens, starts, ends, loss)``.

    Turns stand in the order of their number, then of role and text; repeated
    rows are repeated turns.  A null role or text is empty, and turns without a
    conversation form one together.  ``starts`` and ``ends`` are the tokens'
    character offsets in ``formatted``; ``loss`` marks the tokens of texts by
    ``learn_from``.  ``tokenizer`` is the file of a byte-level tokenizer, by
    default ``TOKENIZER_FILE`` in the folder that ``TOKENIZER_DIR`` names; the
    tasks get its contents.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        contents = file.read()
    whole = turns.groupBy(F.col(conv_col).alias("id")).agg(F.array_sort(F.collect_list(F.struct(
        F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")))).alias("turns"))
    id_type = whole.schema["id"].dataType.simpleString()
    return whole.select("id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
                        .alias("turns")).mapInArrow(
        _encoded(contents, learn_from),
        f"id {id_type}, formatted string, tokens array<int>, starts array<int>, ends array<int>, loss array<boolean>")


def learned_texts(formatted: str, starts: np.ndarray, ends: np.ndarray, loss: np.ndarray) -> list[str]:
    """The texts under the loss mask, one for each run of adjoining tokens in it."""
    starts, ends = starts[loss], ends[loss]
    if not len(starts):
        return []
    new = np.r_[True, starts[1:] > ends[:-1]]
    return [unescape(formatted[a:b]) for a, b in zip(starts[new], ends[np.r_[new[1:], True]])]


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``(id, turns, learned, formatted_chars)``, with roles and texts as they were."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        for batch in batches:
            texts = batch.column(1).to_pylist()
            turns = [[{"role": unescape(r), "text": unescape(t)} for r, t in TURN.findall(text)] for text in texts]
            learned = [learned_texts(text, *(x.values.to_numpy(zero_copy_only=False) for x in spans))
                       for text, *spans in zip(texts, *(batch.column(k) for k in (2, 3, 4)))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(turns, pa.list_(turn)), pa.array(learned, pa.list_(pa.string())),
                 pa.array([len(text) for text in texts], pa.int64())],
                names=["id", "turns", "learned", "formatted_chars"])

    id_type = formatted.schema["id"].dataType.simpleString()
    return formatted.select("id", "formatted", "starts", "ends", "loss").mapInArrow(
        run, f"id {id_type}, turns array<struct<role: string, text: string>>, learned array<string>, "
             "formatted_chars bigint")
