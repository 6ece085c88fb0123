"""Byte-pair encoding of whole texts with a published word vocabulary, cut into independent pieces first.

A merge can only join symbols that some vocabulary token holds side by side. Wherever two neighbouring
bytes never occur together inside a token, no token can span them, so the text may be cut there and each
piece encoded alone; the concatenated results equal the encoding of the whole. Blanks are the most common
such cuts. Short pieces repeat a great deal within a collection, so their encodings are remembered, up to a
bounded number. Long ones, such as paragraphs of languages written without blanks, are not.

The vocabulary file is one of the `tokenizers` library: a BPE model with an end-of-word suffix whose
normaliser and splitter drop white space. The library itself normalises and splits the pieces, so odd
characters are treated exactly as it does.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from hashlib import sha256
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType
from tokenizers import Tokenizer

from lineweave.session import read_table

VOCABULARY = "word_bpe_49k.json"
REMEMBERED = 200_000  # pieces in each of the two halves of a Python process's memory
LONGEST_REMEMBERED = 40  # characters of a piece; together with the number of pieces this bounds the memory in bytes


class PieceEncoder(dict):
    """Maps blank-free pieces of text to their token ids, packed as little-endian 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        library, model = Tokenizer.from_file(path), settings["model"]
        self.older: dict[str, bytes] = {}
        self.normalize = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.suffix = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = [library.id_to_token(i) for i in range(library.get_vocab_size())]
        #: Pairs of neighbouring symbols inside tokens; the last symbol of a word carries the suffix.
        self.joined = {pair for token in model["vocab"] for symbols in [self.symbols(token)] for pair in zip(symbols, symbols[1:])}
        #: The library's merging of one fragment: `closing` ends a word, `inner` is followed by more of it.
        self.closing = library.model.tokenize
        self.inner = Tokenizer.from_str(json.dumps(settings | {"model": model | {"end_of_word_suffix": None}})).model.tokenize

    def symbols(self, token: str) -> list[str]:
        word = token.removesuffix(self.suffix)
        if word == token or not word:
            return list(token)
        return [*word[:-1], word[-1] + self.suffix]

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:  # what is in use comes back from the older half, the rest is forgotten
            self.older = dict(self)
            self.clear()
        if (known := self.older.get(piece)) is not None:
            self[piece] = known
            return known
        ids: list[int] = []
        if piece.isascii() and piece.isalpha():  # one word, of which the normaliser only changes the case
            ids = self.word(piece.lower())
        else:
            for part in self.special_pattern.split(piece) if self.special_pattern else [piece]:
                if part in self.special:
                    ids.append(self.special[part])
                elif part:
                    for word, _ in self.split(self.normalize(part)):
                        ids += self.word(word)
        packed = pack(f"<{len(ids)}I", *ids)
        if len(piece) <= LONGEST_REMEMBERED:
            self[piece] = packed
        return packed

    def word(self, word: str) -> list[int]:
        """Cut a word between symbols that no token holds side by side, and merge each fragment by itself."""
        symbols = [*word[:-1], word[-1] + self.suffix]
        cuts = [i for i, pair in enumerate(zip(symbols, symbols[1:]), 1) if pair not in self.joined]
        if not cuts:
            return [token.id for token in self.closing(word)]
        ids = [token.id for start, end in zip([0, *cuts], cuts) for token in self.inner(word[start:end])]
        return ids + [token.id for token in self.closing(word[cuts[-1]:])]

    def packed(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian 32-bit integers."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        return np.frombuffer(self.packed(text), "<u4")


@lru_cache(2)
def encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(text: str, path: str) -> Column:
    """Token ids of a text column; a null text has none. Every worker must be able to read `path`."""
    @arrow_udf(ArrayType(IntegerType()))
    def encoded(texts: pa.Array) -> pa.Array:
        own, ids, offsets = encoder(path), bytearray(), [0]
        for text in texts:  # one growing buffer, which Arrow takes over without a copy
            ids += own.packed(text.as_py() or "")
            offsets.append(len(ids) // 4)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))

    return encoded(F.col(text))


def decode(ids: str, path: str) -> Column:
    """The tokens of an id column as text, joined by blanks as the vocabulary's own decoder does."""
    @arrow_udf(StringType())
    def decoded(lists: pa.Array) -> pa.Array:
        token = encoder(path).tokens.__getitem__
        return pa.array([" ".join(map(token, i.values.to_pylist())) if i.is_valid else None for i in lists], pa.string())

    return decoded(F.col(ids))


def digests(ids: str, path: str) -> Column:
    """n_tokens, ids_sha256 (of little-endian unsigned 32-bit integers) and decoded_sha256 of an id column, in one pass."""
    @arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digested(lists: pa.Array) -> pa.Array:
        token, rows = encoder(path).tokens.__getitem__, []
        for i in lists:
            own = i.values.to_numpy(zero_copy_only=False).astype("<u4")
            decoded = " ".join(map(token, own.tolist())).encode()
            rows.append((len(own), sha256(own.tobytes()).hexdigest(), sha256(decoded).hexdigest()))
        n, first, second = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(first, pa.string()), pa.array(second, pa.string())],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digested(F.col(ids))


def tokenized(documents: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `documents`: its id and `ids`, the tokens of its whole text (none for null and blank texts)."""
    return documents.select(F.col(id_column), encode(text_column, path).alias("ids"))


def token_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    path = vocabulary or vocabulary_path()
    tokens = tokenized(read_table(spark, tables_dir, "documents"), path)
    return tokens.select("doc_id", digests("ids", path).alias("d")).select("doc_id", "d.*")
