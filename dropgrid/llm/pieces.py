"""SentencePiece encoding and decoding by a streaming Viterbi search.

For a BPE model, a segmentation is the right one exactly if every two
neighbouring pieces would stay apart when merged on their own. The search goes
through a text once and keeps, for each position in a window as long as the
longest piece, the piece that ends there on the one valid path. A later piece
can start at any position of the window; as soon as the paths of all of them
share a boundary, the ids before it are final and leave the window. Memory is
bounded by the window, whatever the text's length.

A null text is an empty text with no ids. A character that the model lacks is
written as its bytes. Decoding gives the text back, except that U+2581, which
the model uses for the space, comes back as a space.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dropgrid.llm.common import kept, texts
from dropgrid.llm.words import SHORT, STEM, Units, lengths_by_ending

SPACE = "▁"


class PieceCodec:
    """Encodes and decodes texts with a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        if size > 65_536:
            raise ValueError(f"{path} has {size} pieces; ids are kept as 16 bits")
        normal = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in normal}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.lengths = lengths_by_ending(self.ids)
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.written = [b""] * size
        for piece, i in self.ids.items():
            self.written[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.written[i] = bytes([value])
        self.apart: dict[tuple[str, str], bool] = {}
        self.stems: dict[str, dict[int, tuple[int, str]]] = {}
        self.units = Units(self.unit_ids)

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by repeated merging of the best neighbours."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.scores]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def stay_apart(self, left: str, right: str) -> bool:
        known = self.apart.get((left, right))
        if known is None:
            known = left + right not in self.ids and self.merged(left + right) == [left, right]
            if len(self.apart) < 500_000:
                self.apart[left, right] = known
        return known

    def segments(self, text: str) -> Iterator[str]:
        """The pieces of a text, each as soon as it is certain."""
        stem = self.stems.get(text[:STEM]) if len(text) > STEM else None
        # position: where its last piece starts, and the piece
        ends: dict[int, tuple[int, str]] = dict(stem) if stem else {0: (0, "")}
        done = 0
        for end in range(STEM + 1 if stem else 1, len(text) + 1):
            for length in self.lengths.get(text[max(0, end - 3) : end], SHORT):
                start = end - length
                piece = text[max(0, start) : end]
                if start >= done and (piece in self.ids or length == 1) and start in ends and (not start or self.stay_apart(ends[start][1], piece)):
                    ends[end] = (start, piece)
                    break
            if end == STEM and len(self.stems) < 200_000:
                self.stems[text[:STEM]] = dict(ends)
            if end == len(text) or end - done >= 4 * self.longest:
                last = [end] if end == len(text) else [p for p in range(end - self.longest + 1, end + 1) if p in ends]
                while len(set(last)) > 1:  # walk the latest path back until all meet
                    latest = max(last)
                    last = [ends[p][0] if p == latest else p for p in last]
                path, at = [], last[0]
                while at > done:
                    path.append(ends[at][1])
                    at = ends[at][0]
                yield from reversed(path)
                if last[0] > done:
                    done = last[0]
                    ends = {p: v for p, v in ends.items() if p >= done}

    def unit_ids(self, unit: str) -> bytes:
        found: list[int] = []
        for piece in self.segments(unit.replace(" ", SPACE)):
            found += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]
        return np.array(found, "<u2").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; as the model asks, a space is put in front of it."""
        return np.frombuffer(self.units.of(" " + text.replace(SPACE, " ")) if text else b"", "<u2")

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.written.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def piece_codec(path: str) -> PieceCodec:
    """One codec for all tasks of a worker process, so that later tasks find its units known."""
    return kept(("pieces", path), lambda: PieceCodec(path))


def encode_pieces(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, n_pieces, ids, ids_crc32, round_trip) per row.

    `ids` holds 16-bit little-endian ids, `ids_crc32` their checksum as 32-bit
    ones, and `round_trip` tells whether decoding them gives the text again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(path)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = part["text"].to_pylist()
                ids = [codec.encode(text) for text in rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        pa.array(map(len, ids), pa.int64()),
                        pa.array([i.tobytes() for i in ids], pa.binary()),
                        pa.array([zlib.crc32(i.astype("<u4").tobytes()) for i in ids], pa.int64()),
                        pa.array([codec.decode(i) == text.replace(SPACE, " ") for i, text in zip(ids, rows)]),
                    ],
                    ["doc_id", "n_pieces", "ids", "ids_crc32", "round_trip"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts(docs).mapInArrow(run, f"doc_id {kind}, n_pieces long, ids binary, ids_crc32 long, round_trip boolean")
