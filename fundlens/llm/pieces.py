"""SentencePiece token ids with byte spans, and the text they decode to.

Every piece is tied to the bytes of the original text that it came from, so that
labels or edits on text can be carried over to tokens and back.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import sha256, small_parts
from fundlens.session import read_table, ship_package

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"


class SpanEncoder:
    """Encodes texts with a SentencePiece model and keeps the end of each piece.

    A model may rewrite its input through a compiled character map. The library
    then finds the longest mapped prefix at each position and records where it
    came from, and spans are read from that record. Models without a map only
    swap spaces for a marker, so a span ends where the lengths of its pieces add
    up to, which is many times faster. Texts with the marker itself take the
    first way.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        self.processor = SentencePieceProcessor(model_proto=model)
        proto = ModelProto.FromString(model)
        rules = proto.normalizer_spec
        self.plain = (not rules.precompiled_charsmap and not rules.remove_extra_whitespaces
                      and rules.escape_whitespaces and proto.trainer_spec.byte_fallback
                      and not proto.trainer_spec.treat_whitespace_as_suffix)
        self.prefix = int(rules.add_dummy_prefix)
        kinds = ModelProto.SentencePiece
        width = {kinds.CONTROL: lambda _: 0, kinds.BYTE: lambda _: 1}
        self.widths = np.array([width.get(p.type, lambda s: len(s.replace(SPACE, " ").encode()))(p.piece)
                                for p in proto.pieces], np.int32)

    def encode(self, text: str) -> tuple[list[int], np.ndarray]:
        """Token ids, closed by the end id, and the byte offset at which each ends."""
        if self.plain and SPACE not in text:
            ids = self.processor.encode(text, add_eos=True)
            return ids, np.maximum(np.cumsum(self.widths[ids], dtype=np.int32) - self.prefix, 0)
        return self.recorded(text)

    def recorded(self, text: str) -> tuple[list[int], np.ndarray]:
        """The same from the library's own record of source positions."""
        pieces = self.processor.encode(text, return_type="proto").pieces
        return ([*(p.id for p in pieces), self.processor.eos_id()],
                np.array([*(p.end for p in pieces), len(text.encode())], np.int32))


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> SpanEncoder:
    return SpanEncoder(model)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids, ends, decoded) for every row of ``docs``.

    ``ids`` are the token ids of the whole text with an end id last; ``ends``
    are the byte offsets at which the pieces end in the UTF-8 text, each piece
    starting where the one before ended; ``decoded`` is the text of ``ids``.
    NULL counts as an empty text, which has the end id only. Repeated rows each
    get a row. The model file is read where the job is started and sent along
    with the tasks.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for part in chain.from_iterable(map(small_parts, batches)):
            all_ids, all_ends, decoded = [], [], []
            for text in part.column("text").to_pylist():
                ids, ends = encoder.encode(text or "")
                decoded.append(encoder.processor.decode(ids))
                all_ids.append(np.array(ids, np.int32))
                all_ends.append(ends)
            starts = np.cumsum([0, *map(len, all_ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(starts, np.concatenate(all_ids)),
                 pa.ListArray.from_arrays(starts, np.concatenate(all_ends)), pa.array(decoded, pa.string())],
                ["doc_id", "ids", "ends", "decoded"])

    ship_package(docs.sparkSession)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(encode, "doc_id long, ids array<int>, ends array<int>, decoded string"))


def token_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document: number of tokens, digests of ids and decoded text, and the
    number of bytes of the text that the pieces cover."""
    return encode_documents(docs, model_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        sha256(F.col("decoded")).alias("decoded_sha256"),
        F.element_at("ends", -1).cast("long").alias("n_bytes"))


def token_digests_query(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token digests of all documents. The folder of tokenizer models defaults
    to the one that the environment variable TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read_table(spark, base, "documents"), os.path.join(folder, MODEL_FILE))
