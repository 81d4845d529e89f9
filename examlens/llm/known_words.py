"""A memory of what was worked out for words, bounded by its size in bytes."""

from __future__ import annotations

ENTRY_BYTES = 200  # about what a short word and its value take


class KnownWords(dict):
    """Values of words seen before.  Subclasses work out new ones in ``__missing__`` and ``keep`` them.

    Nothing is kept beyond about ``most_bytes``, so texts whose words are whole sentences, as in
    languages without spaces, do not fill a worker's memory.  ``make_room``, called between texts,
    forgets everything once that size is reached.
    """

    def __init__(self, most_bytes: int):
        super().__init__()
        self.most_bytes, self.held = most_bytes, 0

    def keep(self, word: str, value):
        if self.held < self.most_bytes:
            self[word] = value
            self.held += ENTRY_BYTES + 4 * len(word)
        return value

    def make_room(self) -> None:
        if self.held >= self.most_bytes:
            self.clear()
            self.held = 0
