"""Byte n-grams of many texts at once, as packed integers in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Bytes of text that are turned into n-grams together.
BLOCK_BYTES = 1 << 21


def gram_blocks(texts: Iterable[bytes], order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Packed n-grams of ``texts`` in blocks: grams, start of each piece, text number of each piece.

    Every byte of a text gives one n-gram, which ends at that byte; the first
    ones reach into ``order - 1`` line breaks put before the text. Texts over
    the block size are cut into pieces that overlap, so no n-gram is lost.
    """
    lead = order - 1
    pieces: list[bytes] = []
    owners: list[int] = []
    size = 0
    for number, text in enumerate(texts):
        padded = b"\n" * lead + text
        for at in range(0, len(text), BLOCK_BYTES):
            piece = padded[at : at + BLOCK_BYTES + lead]
            if size and size + len(piece) > BLOCK_BYTES:
                yield _pack(pieces, order), _starts(pieces, lead), np.array(owners)
                pieces, owners, size = [], [], 0
            pieces.append(piece)
            owners.append(number)
            size += len(piece)
    if pieces:
        yield _pack(pieces, order), _starts(pieces, lead), np.array(owners)


def _starts(pieces: list[bytes], lead: int) -> np.ndarray:
    return np.cumsum([0, *[len(p) - lead for p in pieces[:-1]]])


def _pack(pieces: list[bytes], order: int) -> np.ndarray:
    """N-grams of each piece in turn, none across two pieces."""
    raw = np.frombuffer(b"".join(pieces), dtype=np.uint8).astype(np.uint32)
    grams = raw[: len(raw) - order + 1].copy()
    for i in range(1, order):
        grams = (grams << np.uint32(8)) | raw[i : len(raw) - order + 1 + i]
    ends = np.cumsum([len(p) for p in pieces[:-1]], dtype=np.int64)
    across = (ends[:, None] - np.arange(1, order)).ravel()
    return np.delete(grams, across) if len(across) else grams


class GramCounter:
    """Counts of packed n-grams, kept as one sorted array."""

    def __init__(self) -> None:
        self.grams = np.zeros(0, dtype=np.uint32)
        self.counts = np.zeros(0, dtype=np.int64)

    def add(self, grams: np.ndarray) -> None:
        new, counts = np.unique(grams, return_counts=True)
        both = np.concatenate([self.grams, new])
        self.grams, place = np.unique(both, return_inverse=True)
        self.counts = np.bincount(place, np.concatenate([self.counts, counts]), len(self.grams)).astype(np.int64)
