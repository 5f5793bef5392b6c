"""Encode each distinct piece of text once per task instead of each occurrence."""

from __future__ import annotations

from collections.abc import Callable


class ChunkCache(dict):
    """Bounded memory of encoded pieces, filled by ``encode`` when a piece is looked up.

    It starts afresh when it holds ``limit`` entries; results don't change.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        code = self[piece] = self.encode(piece)
        return code

    def join(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.__getitem__, pieces))
