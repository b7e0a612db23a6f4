"""Byte-pair encoding and decoding with a given vocabulary, merged through a segment tree.

A word's adjacent pairs are the leaves of a minimum tree over (merge rank, position), so its root
is always the leftmost pair of lowest rank.  Applying a merge changes at most three leaves and
costs a logarithmic number of updates, which keeps words of any length affordable.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.texts import map_texts

#: The word pattern that the vocabulary was made with; anything else separates words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
)
#: Encoded words kept by a task before it starts afresh, which bounds its memory.
KEPT_WORDS = 200_000
NO_PAIR = 1 << 62


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte: itself if visible, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Codec:
    """Encodes and decodes texts like the vocabulary file says; small enough to broadcast."""

    def __init__(self, definition: str):
        loaded = json.loads(definition)
        ids = loaded["model"]["vocab"]
        end = loaded["model"]["end_of_word_suffix"]
        letters = byte_letters()
        self.tokens = {i: token for token, i in ids.items()}
        self.inner = [ids[letters[b]] for b in range(256)]
        self.last = [ids[letters[b] + end] for b in range(256)]
        self.merges = {}
        for rank, (left, right) in enumerate(loaded["model"]["merges"]):
            self.merges[ids[left], ids[right]] = (rank, ids[left + right])
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.tokens |= {i: token for token, i in self.special.items()}
        self.special_pattern = "(" + "|".join(map(regex.escape, self.special)) + ")"
        self.words: dict[str, tuple[bytes, str]] = {}

    @classmethod
    def from_file(cls, path: str) -> Codec:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def merge(self, symbols: list[int]) -> list[int]:
        """The symbols after all merges, each time the leftmost pair of lowest rank."""
        pairs, merges = len(symbols) - 1, self.merges
        if pairs < 1:
            return symbols
        size = 1 << (pairs - 1).bit_length()
        tree = [NO_PAIR] * (2 * size)
        for i in range(pairs):
            if found := merges.get((symbols[i], symbols[i + 1])):
                tree[size + i] = found[0] << 32 | i
        for node in range(size - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        after, before = list(range(1, pairs + 2)), list(range(-1, pairs))
        while (best := tree[1]) != NO_PAIR:
            at = best & 0xFFFFFFFF
            gone = after[at]
            symbols[at] = merges[symbols[at], symbols[gone]][1]
            symbols[gone] = -1
            following = after[at] = after[gone]
            if following <= pairs:
                before[following] = at
            for i in (gone, at, before[at]):
                if i < 0 or i >= pairs:
                    continue
                right = after[i]
                found = merges.get((symbols[i], symbols[right])) if right <= pairs and i != gone else None
                node = size + i
                tree[node] = found[0] << 32 | i if found else NO_PAIR
                while node > 1:
                    node >>= 1
                    left, right = tree[2 * node], tree[2 * node + 1]
                    tree[node] = left if left < right else right
        return [s for s in symbols if s >= 0]

    def encode_word(self, word: str) -> tuple[bytes, str]:
        raw = word.encode("utf-8", "surrogatepass")
        symbols = [self.inner[b] for b in raw[:-1]] + [self.last[raw[-1]]]
        return self.packed(self.merge(symbols))

    def packed(self, ids: list[int]) -> tuple[bytes, str]:
        return struct.pack(f"<{len(ids)}I", *ids), " ".join(map(self.tokens.__getitem__, ids))

    def encode(self, text: str) -> tuple[bytes, str]:
        """A text's ids as little-endian 32-bit integers, and the text that they decode to."""
        found: list[tuple[bytes, str]] = []
        for part in regex.split(self.special_pattern, text) if "<|" in text else [text]:
            if part in self.special:
                found.append(self.packed([self.special[part]]))
                continue
            # Letter by letter, a capital sigma always becomes the same small one.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in WORDS.findall(part):
                piece = self.words.get(word)
                if piece is None:
                    if len(self.words) >= KEPT_WORDS:
                        self.words.clear()
                    piece = self.words[word] = self.encode_word(word)
                found.append(piece)
        return b"".join([ids for ids, _ in found]), " ".join([decoded for _, decoded in found])

    def decode(self, ids: bytes) -> str:
        return " ".join(self.tokens[i] for (i,) in struct.iter_unpack("<I", ids))


def encode_documents(docs: DataFrame, vocabulary: str, keep: list[str] | None = None) -> DataFrame:
    """Each document with ``ids`` (little-endian 32-bit integers) and ``decoded``, their text again.

    Null texts count as empty and give no ids.  Repeated rows, ties and null ids of documents are
    rows like any other.  ``vocabulary`` is the path of a tokenizer definition on the driver.
    """
    codec = docs.sparkSession.sparkContext.broadcast(Codec.from_file(vocabulary))

    def encode(texts: list[str]) -> dict:
        found = [codec.value.encode(t) for t in texts]
        return {"ids": [ids for ids, _ in found], "decoded": [decoded for _, decoded in found]}

    return map_texts(docs, encode, "ids binary, decoded string", keep)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    encoded = encode_documents(docs, default_vocabulary(), keep=["doc_id"])
    return encoded.select(
        "document.doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
