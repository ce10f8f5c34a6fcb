"""Cuckoo filter over SHA-256 digests, and a hash bucket of texts indexed by it.

The filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) stores a 16-bit fingerprint (tag) of each
digest in one of two candidate rows of four slots. A digest with no matching tag is definitely new.
A match may be a false positive, so it is verified against the stored digest and then the stored text.
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

from plumbline.llm.text import WHITESPACE

_SLOTS_PER_ROW = 4
_MAX_EVICTIONS = 128
_WHITESPACE_BYTES = WHITESPACE.encode()


def equals_ignoring_whitespace(text: bytes, other: bytes) -> bool:
    """Return whether two texts are equal after removing whitespace."""
    return text == other or (
        text.translate(None, _WHITESPACE_BYTES)
        == other.translate(None, _WHITESPACE_BYTES)
    )


class CuckooFilter:
    """Table of two-byte tags with a power-of-two row count. Tag 0 marks an empty slot."""

    def __init__(self, tags: bytes) -> None:
        self.tags = array("H", tags)
        self._row_mask = len(self.tags) // _SLOTS_PER_ROW - 1

    def __contains__(self, digest: bytes) -> bool:
        return bool(self.hits(digest))

    def hits(self, digest: bytes) -> list[int]:
        """Return the candidate slots whose tag matches ``digest``."""
        row, tag = self.address(digest)
        slots = (*self.slots(row), *self.slots(self.other_row(row, tag)))
        return [slot for slot in slots if self.tags[slot] == tag]

    def address(self, digest: bytes) -> tuple[int, int]:
        """Return the primary row and tag for ``digest``."""
        row, tag = struct.unpack_from("<QH", digest)
        return row & self._row_mask, tag or 1

    def other_row(self, row: int, tag: int) -> int:
        """Return a tag's alternate row. The mapping is symmetric, so relocation needs no digest."""
        return (row ^ (tag * 0x9E3779B1 >> 8)) & self._row_mask

    @staticmethod
    def slots(row: int) -> range:
        return range(row * _SLOTS_PER_ROW, (row + 1) * _SLOTS_PER_ROW)


@dataclass(eq=False)
class Entry:
    """The first occurrence of a distinct text and the number of active documents that share it."""

    digest: bytes
    text: bytes
    n_copies: int = 0


class Bucket:
    """The active entries in one hash bucket of a corpus, indexed by a cuckoo filter."""

    def __init__(self) -> None:
        self._clear(4 * _SLOTS_PER_ROW)

    def __iter__(self) -> Iterator[Entry]:
        return (entry for entries in self._stored if entries for entry in entries)

    def insert(self, digest: bytes, text: bytes, n_copies: int = 1) -> Entry:
        """Get or create the entry for ``text``, add ``n_copies`` to its count and return it."""
        slot = self._slot_of(digest)
        entries = [] if slot is None else self._stored[slot]
        entry = next(
            (
                entry
                for entry in entries
                if equals_ignoring_whitespace(entry.text, text)
            ),
            None,
        )
        if entry is None:
            entry = Entry(digest, text)
            entries.append(entry)
        if slot is None and (overflow_entries := self._place(entries)):
            self._grow(overflow_entries)
        entry.n_copies += n_copies
        return entry

    def delete(self, entry: Entry) -> None:
        """Remove a stored entry and free its slot unless another entry shares the digest."""
        slot = self._slot_of(entry.digest)
        self._stored[slot].remove(entry)
        if not self._stored[slot]:
            self.filter.tags[slot], self._stored[slot] = 0, None

    def _slot_of(self, digest: bytes) -> int | None:
        hits = self.filter.hits(digest)
        return next(
            (slot for slot in hits if self._stored[slot][0].digest == digest), None
        )

    def _place(self, entries: list[Entry]) -> list[Entry] | None:
        """Insert a digest's entries, evicting as needed. On overflow, return the unplaced ones."""
        cuckoo = self.filter
        tags = self.filter.tags
        stored = self._stored
        row, tag = cuckoo.address(entries[0].digest)
        for eviction in range(_MAX_EVICTIONS):
            for slot in (*cuckoo.slots(row), *cuckoo.slots(cuckoo.other_row(row, tag))):
                if not tags[slot]:
                    tags[slot], stored[slot] = tag, entries
                    return None
            slot = cuckoo.slots(row)[(tag + eviction) % _SLOTS_PER_ROW]
            tag, tags[slot] = tags[slot], tag
            entries, stored[slot] = stored[slot], entries
            row = cuckoo.other_row(row, tag)
        return entries

    def _grow(self, overflow_entries: list[Entry]) -> None:
        """Double the capacity and rehash the digests, as tags alone cannot determine new rows."""
        entry_groups = [overflow_entries, *filter(None, self._stored)]
        self._clear(2 * len(self._stored))
        while any(self._place(entries) for entries in entry_groups):
            self._clear(2 * len(self._stored))

    def _clear(self, n_slots: int) -> None:
        self.filter = CuckooFilter(bytes(2 * n_slots))
        self._stored: list[list[Entry] | None] = [None] * n_slots
