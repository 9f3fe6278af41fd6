"""Byte-level BPE: encode whole texts to token ids with a rank file, and decode ids back to bytes.

The rank file is turned into a sentencepiece BPE model in memory. Each byte
stands for one printable character, each token is the piece of its bytes'
characters, and a piece's score is its negative rank, so sentencepiece merges
the pair of lowest rank first. No normalisation takes place. Texts are split
by the vocabulary's pattern first and every match is encoded on its own.

Defined results: a null text counts as empty and has no ids; repeated rows
are encoded each; other columns are not read.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
import sentencepiece as spm
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposcope.llm.texts import map_slices, utf8

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Byte b is written as the character U+0100 + b, which no normaliser or splitter treats specially.
CHARACTER_OF_BYTE = {b: chr(0x100 + b) for b in range(256)}

# Distinct matches of the split pattern whose ids a worker remembers; beyond it the memory starts afresh.
MEMORY_ENTRIES = 400_000


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the lines ``base64 rank`` of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def as_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(CHARACTER_OF_BYTE)


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """The vocabulary as a serialised sentencepiece BPE model whose first pieces are the tokens by rank."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        model.pieces.add(piece=as_characters(token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=pb.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = pb.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(ranks)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encoder and decoder over one rank file's contents."""

    def __init__(self, rank_file: bytes):
        self.ranks = read_ranks(rank_file)
        in_order = sorted(self.ranks.items(), key=lambda item: item[1])
        self.tokens = {rank: token for token, rank in in_order}
        # Ranks may have gaps; the model numbers its pieces without them.
        self.rank_of_piece = [rank for _, rank in in_order]
        self.model = spm.SentencePieceProcessor(model_proto=sentencepiece_model(self.ranks))
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.names = {rank: str(rank) for rank in self.tokens}
        self.memory: dict[str, Sequence[int]] = {}

    def encode_bytes(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of each piece, merged as a whole without splitting it."""
        found = self.model.encode([as_characters(p) for p in pieces], num_threads=1)
        return [[self.rank_of_piece[i] for i in ids] for ids in found]

    def learn(self, matches: set[str]) -> None:
        """Encode matches that memory lacks; a match that is itself a token is that token."""
        merged = []
        for match in matches:
            rank = self.ranks.get(match.encode("utf-8"))
            if rank is None:
                merged.append(match)
            else:
                self.memory[match] = (rank,)
        self.memory.update(zip(merged, self.encode_bytes([m.encode("utf-8") for m in merged]), strict=True))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text."""
        if len(self.memory) > MEMORY_ENTRIES:
            self.memory.clear()
        split = [self.pattern.findall(text) for text in texts]
        self.learn({m for matches in split for m in matches if m not in self.memory})
        return [list(chain.from_iterable(map(self.memory.__getitem__, matches))) for matches in split]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def encode_documents(docs: DataFrame, rank_path: str, with_ids: bool = True) -> DataFrame:
    """Encode each text with the rank file at ``rank_path``, which the driver reads and sends to the workers.

    Per row: ``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, if asked for, ``ids``.

    ``ids_sha256`` is of the decimal ids joined by commas, ``decoded_sha256``
    of the bytes that decoding the ids gives back.
    """
    with open(rank_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def compute(part: pa.RecordBatch) -> dict[str, object]:
        codec = _codec(shared.value)
        counts, id_hashes, text_hashes, all_ids = [], [], [], []
        texts = [value.decode("utf-8", "replace") for value in part.column("data").to_pylist()]
        for ids in codec.encode(texts):
            counts.append(len(ids))
            id_hashes.append(hashlib.sha256(",".join(map(codec.names.__getitem__, ids)).encode()).hexdigest())
            text_hashes.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            if with_ids:
                all_ids.append(ids)
        out = {
            "n_tokens": pa.array(counts, pa.int64()),
            "ids_sha256": pa.array(id_hashes, pa.string()),
            "decoded_sha256": pa.array(text_hashes, pa.string()),
        }
        return out | ({"ids": pa.array(all_ids, pa.list_(pa.int32()))} if with_ids else {})

    added = "n_tokens long, ids_sha256 string, decoded_sha256 string" + (", ids array<int>" if with_ids else "")
    return map_slices(docs.select("doc_id", utf8().alias("data")), compute, ["doc_id"], added)
