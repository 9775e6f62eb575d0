"""Find short benchmark items inside long documents.

Resemblance between an item and a long document is close to zero even when the document holds
the whole item, so the search estimates containment instead. Items are partitioned by their
number of shingles; each keeps a MinHash sketch, the shingles that are smallest under several
hash functions. A document holds each of those with a probability equal to the share of the item
it contains, whatever the document's own length. A document that holds any part of an item's
sketch is compared with the item exactly, shingle text by shingle text.

Items are searched in blocks of bounded size, each of which is sent to every task; the
documents are never shuffled or paired with each other.

Texts are lower-cased (A-Z). An item of fewer words than a shingle is one shingle of all its
words, found as the same run of words. Items without words match nothing, as do null and empty
documents. Repeated items and documents each get their rows.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lakehour.llm.words import Words, blocks, mix

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Words of the items that one pass over the documents searches for.
BLOCK_WORDS = 2_000_000
#: Slots of the table that rules out most shingles before the sketches are searched.
FILTER_SLOTS = 1 << 20
#: Items with at most this many shingles, hash functions of their sketch.
SIZE_PARTITIONS = ((8, 8), (64, 12), (2**62, 16))


def shingle_texts(text: str | None, width: int) -> set[bytes]:
    """The runs of ``width`` lower-cased words of a text, words joined by one space."""
    words = (text or "").encode().lower().split()
    return {b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


class ItemIndex:
    """Sketches and shingles of one bounded block of items, as arrays a task can search."""

    def __init__(self, items: list[str | None], width: int, threshold: float):
        self.width, self.threshold = width, threshold
        self.shingles = [shingle_texts(t, width) for t in items]
        #: Words of each item's shingles: fewer than ``width`` only for shorter items.
        self.lengths = [min((s.count(b" ") + 1 for s in own), default=0) for own in self.shingles]
        sketches: dict[int, list[tuple[int, int]]] = {}
        for item, length in enumerate(self.lengths):
            if length:
                hashes = np.unique(Words(pa.array([items[item]]), lower=True).shingles(length)[0])
                functions = next(k for limit, k in SIZE_PARTITIONS if len(hashes) <= limit)
                salts = mix(np.arange(1, functions + 1, dtype=np.uint64))
                smallest = hashes[mix(hashes[None, :] ^ salts[:, None]).argmin(axis=1)]
                sketches.setdefault(length, []).extend((int(h), item) for h in np.unique(smallest))
        self.sketches = {
            length: (np.array([h for h, _ in rows], np.uint64), np.array([i for _, i in rows]))
            for length, rows in ((n, sorted(rows)) for n, rows in sketches.items())
        }

    def search(self, texts: pa.Array) -> list[list[tuple[int, float]]]:
        """For each text, the items it contains."""
        found: list[list[tuple[int, float]]] = []
        mask = np.uint64(FILTER_SLOTS - 1)
        filters = {}
        for length, (keys, _) in self.sketches.items():
            filters[length] = np.zeros(FILTER_SLOTS, bool)
            filters[length][keys & mask] = True
        for start, stop in blocks(texts):
            words = Words(texts[start:stop], lower=True)
            hashes = words.hashes()
            candidates: set[tuple[int, int]] = set()
            for length, (keys, items) in self.sketches.items():
                runs, bounds = words.shingles(length, hashes)
                near = np.flatnonzero(filters[length][runs & mask])
                left = np.searchsorted(keys, runs[near], side="left")
                right = np.searchsorted(keys, runs[near], side="right")
                text = np.searchsorted(bounds, near, side="right") - 1
                for t, a, b in zip(text[right > left], left[right > left], right[right > left]):
                    candidates.update((int(t), int(i)) for i in items[a:b])
            matches: dict[int, list[tuple[int, float]]] = {}
            held: tuple[int, int, set[bytes]] = (-1, -1, set())
            for t, item in sorted(candidates, key=lambda c: (c[0], self.lengths[c[1]], c[1])):
                length = self.lengths[item]
                if held[:2] != (t, length):
                    held = t, length, shingle_texts(texts[start + t].as_py(), length)
                share = len(self.shingles[item] & held[2]) / len(self.shingles[item])
                if share >= self.threshold:
                    matches.setdefault(t, []).append((item, share))
            found += [matches.get(t, []) for t in range(stop - start)]
        return found


def item_blocks(items: DataFrame, block_words: int = BLOCK_WORDS):
    """Yield the items as lists of (id, text), each list holding a bounded number of words."""
    block, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        n = len((row.text or "").split())
        if block and size + n > block_words:
            yield block
            block, size = [], 0
        block.append(row)
        size += n
    if block:
        yield block


def _search(block: list, items: DataFrame, width: int, threshold: float):
    """A column function giving, for each text, the items of ``block`` it contains."""
    index = ItemIndex([row.text for row in block], width, threshold)
    ids = [row.item_id for row in block]
    item_id = items.schema["item_id"].dataType
    matches = pa.list_(pa.struct([("item_id", to_arrow_type(item_id)), ("containment", pa.float64())]))

    def search(texts: pa.Array) -> pa.Array:
        rows = index.search(texts)
        return pa.array([[{"item_id": ids[i], "containment": c} for i, c in row] for row in rows], matches)

    return F.arrow_udf(search, f"array<struct<item_id: {item_id.simpleString()}, containment: double>>")


def contained_items(
    documents: DataFrame, items: DataFrame, width: int = SHINGLE_WORDS, threshold: float = MIN_CONTAINMENT
) -> DataFrame:
    """One row (doc_id, item_id, containment) for each item that a document contains.

    ``containment`` is the share of the item's distinct shingles found in the document.
    """
    searches = [_search(block, items, width, threshold) for block in item_blocks(items)]
    found = [documents.select("doc_id", F.explode(s("text")).alias("m")).select("doc_id", "m.*") for s in searches]
    if found:
        return functools.reduce(DataFrame.unionByName, found)
    no_item = F.lit(None).cast(items.schema["item_id"].dataType)
    return documents.where(F.lit(False)).select("doc_id", no_item.alias("item_id"), F.lit(0.0).alias("containment"))


def without_items(
    documents: DataFrame, items: DataFrame, width: int = SHINGLE_WORDS, threshold: float = MIN_CONTAINMENT
) -> DataFrame:
    """The documents, with all their columns, that contain none of the items."""
    for block in item_blocks(items):
        documents = documents.where(F.size(_search(block, items, width, threshold)("text")) == 0)
    return documents
