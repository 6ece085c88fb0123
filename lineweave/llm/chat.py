"""Chat conversations as token sequences with a loss mask.

Every turn's role and text are encoded on their own, so no token spans a boundary, and reserved ids that
no text can produce are spliced between them: `<|turn|>` role `<|text|>` text `<|end|>`. The loss mask is
the running sum of +1 where an assistant text begins and -1 where it ends.

The same conversation written out as text holds the control strings themselves. Where a message contains
one, of this template or of another common one, a backslash behind its first character keeps it apart;
one that is already escaped gets one more, so that reading back restores every message exactly.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType

VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of this template and of other common ones.
CONTROL = (TURN, TEXT, END, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]",
           "<<SYS>>", "<</SYS>>")
_BEHIND_FIRST = "(?=" + "|".join(re.escape(c[1:]) for c in CONTROL) + ")"
_TO_ESCAPE = re.compile(r"([<\[])(\\*)" + _BEHIND_FIRST)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _BEHIND_FIRST)
LOSS_ROLE = "assistant"
_LONG_BLANK = re.compile(r"\s{4096}")


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


@lru_cache(2)
def encoding(path: str) -> tuple[tiktoken.Encoding, dict[str, int]]:
    """The vocabulary at `path` and the reserved ids, which follow its last one."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    reserved = {name: max(ranks.values()) + 2 + i for i, name in enumerate((TURN, TEXT, END))}
    return tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=reserved), reserved


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_text(own: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text. Long runs of white space, on which the tokenizer runs out of stack, are encoded in parts."""
    ids, at = [], 0
    for blank in _LONG_BLANK.finditer(text):
        ids += own.encode_ordinary(text[at:blank.end()])
        at = blank.end()
    return ids + own.encode_ordinary(text[at:])


def _encoded(column: str, path: str) -> Column:
    @arrow_udf(ArrayType(IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        own = encoding(path)[0]
        return pa.array([encode_text(own, escape(t.as_py() or "")) for t in texts], pa.list_(pa.int32()))

    return ids(F.col(column))


_FORMATTED = "struct<ids:array<int>,loss_mask:array<tinyint>>"


def _assembled(path: str):
    @arrow_udf(_FORMATTED)
    def assembled(conversations: pa.Array) -> pa.Array:
        reserved, out = encoding(path)[1], []
        for conversation in conversations:
            pieces, edges, at = [], [], 0
            for turn in conversation.as_py():
                head = [reserved[TURN], *turn["role_ids"], reserved[TEXT]]
                if turn["role"] == LOSS_ROLE:
                    edges.append((at + len(head), at + len(head) + len(turn["text_ids"])))
                pieces += [head, turn["text_ids"], [reserved[END]]]
                at += len(head) + len(turn["text_ids"]) + 1
            change = np.zeros(at + 1, np.int64)
            for start, end in edges:
                change[start] += 1
                change[end] -= 1
            out.append({"ids": [i for piece in pieces for i in piece], "loss_mask": np.cumsum(change[:-1]).tolist()})
        return pa.array(out, pa.struct([("ids", pa.list_(pa.int32())), ("loss_mask", pa.list_(pa.int8()))]))

    return assembled


def format_conversations(turns: DataFrame, path: str) -> DataFrame:
    """One row per conversation: `conv_id`, `ids` and `loss_mask`, which is 1 on the tokens of assistant texts.

    `turns` has the columns conv_id, turn, role and text. Turns follow `turn`, null first; of repeated
    numbers, role and text decide, and repeated rows stay. A null role or text counts as empty. A null
    conv_id is a conversation of its own. One conversation becomes one row, so it has to fit in memory.
    """
    encoded = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                               F.coalesce("text", F.lit("")).alias("text")).alias("key"),
                           _encoded("role", path).alias("role_ids"), _encoded("text", path).alias("text_ids"))
    ordered = encoded.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("key", "role_ids", "text_ids"))).alias("t"))
    conversation = F.transform("t", lambda t: F.struct(t["key"]["role"].alias("role"), t["role_ids"].alias("role_ids"),
                                                       t["text_ids"].alias("text_ids")))
    return (ordered.select("conv_id", _assembled(path)(conversation).alias("f"))
            .select("conv_id", "f.ids", "f.loss_mask"))


def read_turns(ids: list[int], loss_mask: list[int], path: str) -> dict:
    """Turn a formatted conversation back into its turns, the texts under the loss mask, and its written form."""
    own, reserved = encoding(path)
    names = {i: name for name, i in reserved.items()}
    turns, loss, written, start = [], [], [], 0
    for at, token in enumerate(ids):
        if token not in names:
            continue
        text = own.decode(ids[start:at])
        written += [text, names[token]]
        if names[token] == TEXT:
            turns.append({"role": unescape(text), "text": ""})
        elif names[token] == END:
            turns[-1]["text"] = unescape(text)
            if any(loss_mask[start:at]):
                loss.append(unescape(own.decode([i for i, m in zip(ids[start:at], loss_mask[start:at]) if m])))
        start = at + 1
    return {"turns": turns, "loss": loss, "written": "".join(written)}


def read_back(path: str):
    """An Arrow function of `ids` and `loss_mask` that gives `turns` (role, text), `loss` texts and the `written` form."""
    @arrow_udf("struct<turns:array<struct<role:string,text:string>>,loss:array<string>,written:string>")
    def back(ids: pa.Array, masks: pa.Array) -> pa.Array:
        kind = pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                          ("loss", pa.list_(pa.string())), ("written", pa.string())])
        return pa.array([read_turns(i.as_py(), m.as_py(), path) for i, m in zip(ids, masks)], kind)

    return back


def conversation_digests(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """What every formatted conversation gives back: its turns, the text under the loss mask, and its written length."""
    path = vocabulary or vocabulary_path()
    back = format_conversations(turns, path).select("conv_id", read_back(path)("ids", "loss_mask").alias("b"))
    told = F.transform("b.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("b.loss", "")
    return back.select("conv_id", F.size("b.turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
                       F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                       F.length("b.written").cast("long").alias("formatted_chars"))
