"""Byte-level BPE encoding and decoding of whole text columns.

Texts are split into pieces by character class, and every piece that was not
seen lately is encoded together with all other new pieces: their symbols lie
in one flat array, each round looks all neighbouring pairs up by binary search
over the sorted pair keys and merges every piece's lowest-ranked pair. Pieces
recur, so their ids are kept in a bounded table per Python worker.

The ids equal those of the tokenizer file read by its own library, without
added special tokens; the text of a special token becomes that token's id.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from starloom.llm.text_arrays import KeyTable, hash_spans, ranges, text_chunks

VOCABULARY_FILE = "byte_bpe_50k.json"
MAX_KEPT_PIECES = 400_000

_LETTER, _NUMBER, _OTHER, _SPACE, _SPECIAL, _UNKNOWN = range(6)
#: Characters with the Unicode property White_Space.
_WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_NO_RANK = np.iinfo(np.int64).max


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder for one vocabulary; keep one per Python worker."""

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        ids, characters = spec["model"]["vocab"], _byte_characters()
        value = {c: b for b, c in enumerate(characters)}
        self.byte_ids = np.array([ids[c] for c in characters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.pair_ids = np.array([ids[a + b] for a, b in pairs], np.int64)[order]
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        self.token_bytes = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, number in ids.items():
            self.token_bytes[number] = bytes(value[c] for c in token)
        for token, number in self.special.items():
            self.token_bytes[number] = token
        self.classes = np.full(0x110000, _UNKNOWN, np.uint8)
        self.classes[_WHITE] = _SPACE
        self._forget()

    def _forget(self) -> None:
        self.kept = KeyTable()
        self.flat, self.first, self.size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for token, number in self.special.items():
            text = np.frombuffer(token, np.uint8)
            self._keep(hash_spans(text, np.array([0]), np.array([len(text)])), np.array([number]), np.array([1]))

    def _keep(self, keys: np.ndarray, flat: np.ndarray, size: np.ndarray) -> None:
        self.kept.add(keys)
        self.first = np.concatenate([self.first, len(self.flat) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.flat = np.concatenate([self.flat, flat.astype(np.int32)])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents of a chunk, and where each document's ids begin."""
        starts = self._pieces(data, offsets)
        ends = np.append(starts[1:], len(data))
        keys = hash_spans(data, starts, ends)
        if self.kept.count > MAX_KEPT_PIECES:
            self._forget()
        number = self.kept.find(keys)
        if (new := np.flatnonzero(number < 0)).size:
            fresh, at = np.unique(keys[new], return_index=True)
            self._keep(fresh, *self._merge(data, starts[new[at]], ends[new[at]]))
            number[new] = self.kept.find(keys[new])
        size = self.size[number]
        before = np.concatenate([[0], np.cumsum(size)])
        return self.flat[ranges(self.first[number], size)], before[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def _character_classes(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        code = data[at].astype(np.int64)
        wide = np.flatnonzero(code >= 0x80)
        lead, where = code[wide], at[wide]
        length = 2 + (lead >= 0xE0) + (lead >= 0xF0)
        code[wide] = lead & (0x7F >> length)
        for k in (1, 2, 3):
            more = length > k
            code[wide[more]] = code[wide[more]] << 6 | data[where[more] + k] & 0x3F
        found = self.classes[code]
        if (unknown := found == _UNKNOWN).any():
            for c in np.unique(code[unknown]):
                self.classes[c] = {"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(chr(c))[0], _OTHER)
            found = self.classes[code]
        return found

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Byte starts of the pieces that are encoded on their own.

        A piece is a run of letters, of digits or of other signs, with the one
        blank before it; a run of white space without that blank; or an
        apostrophe with the English ending after it.
        """
        if not len(data):
            return np.zeros(0, np.int64)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        kind, n = self._character_classes(data, at), len(at)
        opens = np.zeros(n + 1, bool)  # where a document, or a text beside a special token, begins
        opens[np.searchsorted(at, offsets)] = True
        opens[n] = True
        whole = data.tobytes() if self.special else b""
        for token in self.special:
            found = whole.find(token)
            while found >= 0:
                end = found + len(token)
                if np.searchsorted(offsets, found, "right") == np.searchsorted(offsets, end - 1, "right"):
                    a, b = np.searchsorted(at, (found, end))
                    kind[a:b], opens[a], opens[b] = _SPECIAL, True, True
                else:
                    end = found + 1
                found = whole.find(token, end)
        first = opens[:n].copy()
        first[1:] |= kind[1:] != kind[:-1]
        blank = kind == _SPACE
        last = np.flatnonzero(blank & ~opens[1:] & ~np.append(blank[1:], True))  # white space right before a sign
        joined = last[data[at[last]] == 32]
        first[last] = True
        first[joined + 1] = False
        quote = np.flatnonzero((data[at] == 39) & first & ~opens[1:])
        quote = quote[kind[quote + 1] == _LETTER]
        one = data[at[quote + 1]]
        two = np.where(opens[np.minimum(quote + 2, n)], 0, data[at[np.minimum(quote + 2, n - 1)]])
        short = np.isin(one, list(b"stmd"))
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        ending = short | long
        after = quote[ending] + 2 + ~short[ending]
        first[quote[ending] + 1] = False
        after = after[after < n]
        first[after[kind[after] == _LETTER]] = True
        return at[first]

    def _merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many different pieces, one after the other, and how many each has."""
        length = ends - starts
        symbol, piece = self.byte_ids[data[ranges(starts, length)]], np.repeat(np.arange(len(starts)), length)
        rank, merged = np.full(len(symbol), _NO_RANK), np.zeros(len(symbol), np.int64)  # of the pair that starts here
        changed = np.arange(len(symbol))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbol):
            rank[changed] = _NO_RANK
            changed = changed[changed < len(symbol) - 1]
            changed = changed[piece[changed] == piece[changed + 1]]
            key = symbol[changed] << 32 | symbol[changed + 1]
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            known = self.pair_keys[at] == key
            rank[changed[known]], merged[changed[known]] = self.pair_ranks[at[known]], self.pair_ids[at[known]]
            heads = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, heads), np.diff(np.append(heads, len(piece))))
            over = lowest == _NO_RANK
            take = (rank == lowest) & ~over
            run = take & ~np.append(False, take[:-1])  # of overlapping pairs, as in "aaa", every other one merges
            index = np.arange(len(take))
            take &= (index - np.maximum.accumulate(np.where(run, index, 0))) % 2 == 0
            symbol[take] = merged[take]
            done.append((symbol[over], piece[over]))
            stay = ~over & ~np.append(False, take[:-1])
            symbol, piece, rank, merged, take = (x[stay] for x in (symbol, piece, rank, merged, take))
            changed = np.flatnonzero(take | np.append(take[1:], False))
        symbol = np.concatenate([s for s, _ in done]) if done else symbol
        piece = np.concatenate([p for _, p in done]) if done else piece
        return symbol[np.argsort(piece, kind="stable")], np.bincount(piece, minlength=len(starts))


_encoders: dict[int, ByteBpe] = {}


def worker_encoder(vocabulary: bytes) -> ByteBpe:
    """This Python worker's encoder for ``vocabulary``, made on first use."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = ByteBpe(vocabulary)
    return _encoders[key]


def encode_texts(
    docs: DataFrame, vocabulary_file: str, text: str = "text", ids: str = "input_ids", decoded: str | None = None
) -> DataFrame:
    """``docs`` with the token ids of column ``text`` in column ``ids`` instead of the text.

    With ``decoded``, a column of that name holds the text that the ids decode
    to. A NULL text counts as empty and has no ids. Repeated rows stay; other
    columns are carried as they are, except that one named like an output
    column is replaced.
    """
    with open(vocabulary_file, "rb") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    added = [ids, *([decoded] if decoded else [])]
    carried = [f for f in docs.schema.fields if f.name not in [text, *added]]
    schema = StructType([*carried, StructField(ids, ArrayType(IntegerType())), *[StructField(c, StringType()) for c in added[1:]]])
    names = [f.name for f in carried]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_encoder(vocabulary.value)
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(text)):
                flat, begins = bpe.encode(data, offsets)
                columns = [batch.column(c)[first:end] for c in names]
                columns.append(pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(flat, pa.int32())))
                if decoded:
                    columns.append(pa.array([bpe.decode(flat[a:b]) for a, b in zip(begins[:-1], begins[1:], strict=True)], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=[*names, *added])

    return docs.select(*names, text).mapInArrow(encode, schema)


def token_digests_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, and digests of the ids and of the decoded text, per document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, vocabulary_path(), decoded="decoded")
    return encoded.select(
        "doc_id",
        F.size("input_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("input_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
