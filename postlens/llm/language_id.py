"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones.  Three neighbouring
letters are bound into one vector: the first two are permuted (rotated by two
places and by one) and all three multiplied.  A text is the sum of its
three-letter vectors, a language the sum over its labelled texts, and a text
is given the language whose sum points most nearly the same way (cosine).

Letters and word boundaries are numbered 0 to 127, so a batch of texts is
first counted into three-letter codes; only codes that occur get a vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Length of the vectors.
DIMENSIONS = 1024

SYMBOLS = 128

#: The answer for text without letters.
UNDETERMINED = "und"

#: Code points counted at once.
BLOCK = 1 << 20

#: Languages whose codes a task counts side by side, at 17 MB each.
COUNTED_LANGUAGES = 16

_items = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
_LETTER = {}


def _symbol_table() -> np.ndarray:
    """The number of every code point: 0 for anything but letters, 1 to 26
    for a to z in either case, 27 to 127 shared by all other letters."""
    if "table" not in _LETTER:
        table = np.zeros(0x110000, np.uint8)
        for point in range(0x110000):
            letter = chr(point)
            if letter.isalpha():
                low = ord(letter.lower()[0])
                table[point] = low - 96 if 97 <= low <= 122 else 27 + low % 101
        _LETTER["table"] = table
    return _LETTER["table"]


def letter_codes(text: str) -> np.ndarray:
    """Three-letter codes of ``text``; a run of other characters is one
    boundary, and so are both ends."""
    symbols = _symbol_table()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    symbols = np.concatenate(([0], symbols, [0])).astype(np.int32)
    symbols = symbols[np.append(True, (symbols[1:] != 0) | (symbols[:-1] != 0))]
    return (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]


def code_vectors(codes: np.ndarray) -> np.ndarray:
    """Bound vectors of three-letter codes, one row each."""
    first, second, third = codes // SYMBOLS**2, codes // SYMBOLS % SYMBOLS, codes % SYMBOLS
    return (np.roll(_items, 2, 1)[first] * np.roll(_items, 1, 1)[second] * _items[third]).astype(np.float32)


def code_blocks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Three-letter codes of many texts in blocks: the text each code is
    from, and the code.  Long texts are spread over several blocks."""
    owners, codes, size = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text or ""), BLOCK):
            codes.append(letter_codes(text[at : at + BLOCK]))
            owners.append(np.full(len(codes[-1]), i))
            size += len(codes[-1])
            if size >= BLOCK:
                yield np.concatenate(owners), np.concatenate(codes)
                owners, codes, size = [], [], 0
    if size:
        yield np.concatenate(owners), np.concatenate(codes)


def _bundled(counts: np.ndarray) -> np.ndarray:
    """The sum of the vectors of all counted codes; whole numbers, so exact."""
    present = np.flatnonzero(counts)
    total = np.zeros(DIMENSIONS)
    for at in range(0, len(present), 8192):
        codes = present[at : at + 8192]
        total += counts[codes].astype(np.float64) @ code_vectors(codes)
    return total


def language_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One vector per language, summed over all rows of a task.

    Codes are counted first, as a count is cheaper than a vector.  At most
    ``COUNTED_LANGUAGES`` tables of counts are held; then they become vectors.
    """
    counts: dict[str, np.ndarray] = {}
    sums: dict[str, np.ndarray] = {}

    def bundle():
        for language, counted in counts.items():
            sums[language] = sums.get(language, 0) + _bundled(counted)
        counts.clear()

    for batch in batches:
        column = batch.column("lang").dictionary_encode()
        languages, of = column.dictionary.to_pylist(), column.indices.to_numpy()
        for owners, codes in code_blocks(batch.column("text").to_pylist()):
            spoken = of[owners]
            for i in np.unique(spoken).tolist():
                if languages[i] not in counts and len(counts) == COUNTED_LANGUAGES:
                    bundle()
                found = np.bincount(codes[spoken == i], minlength=SYMBOLS**3)
                counts[languages[i]] = counts.get(languages[i], 0) + found
    bundle()
    for language, total in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * DIMENSIONS, pa.string()), pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(total)],
            names=["lang", "dimension", "value"],
        )


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """A unit vector per language from every labelled text.

    The texts are summed up in the tasks; the driver receives ``DIMENSIONS``
    numbers per language, however many texts there are.
    """
    texts = labelled.select(F.col(f"`{lang_col}`").alias("lang"), F.col(f"`{text_col}`").alias("text")).dropna()
    parts = texts.mapInArrow(language_sums, "lang string, dimension int, value double")
    sums = parts.groupBy("lang", "dimension").agg(F.sum("value").alias("value")).toPandas()
    profiles = {}
    for language, rows in sums.groupby("lang"):
        total = rows.sort_values("dimension")["value"].to_numpy()
        if total.any():
            profiles[str(language)] = (total / np.linalg.norm(total)).astype(np.float32)
    return profiles


def closest_languages(texts: list[str | None], names: list[str], profiles: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The closest language of each text and its cosine (0 at least)."""
    sums = np.zeros((len(texts), DIMENSIONS), np.float32)
    column_of = np.zeros(SYMBOLS**3, np.int64)
    for owners, codes in code_blocks(texts):
        present = np.flatnonzero(np.bincount(codes, minlength=SYMBOLS**3))
        column_of[present] = np.arange(len(present))
        first, last = owners[0], owners[-1] + 1
        cells = (owners - first) * len(present) + column_of[codes]
        table = np.bincount(cells, minlength=(last - first) * len(present)).reshape(last - first, -1)
        sums[first:last] += table.astype(np.float32) @ code_vectors(present)
    lengths = np.linalg.norm(sums, axis=1)
    if not names:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    cosines = (sums @ profiles.T) / np.maximum(lengths, 1e-9)[:, None]
    best = cosines.argmax(1)
    known = np.array([any(map(str.isalpha, text or "")) for text in texts], bool)
    score = np.where(known, np.clip(cosines[np.arange(len(texts)), best], 0, 1), 0.0)
    return [names[b] if k else UNDETERMINED for b, k in zip(best.tolist(), known.tolist())], score


def language_of(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """``struct<lang, score>`` for a text column: the closest of the learned
    languages and its cosine from 0 to 1; ``und`` and 0 for NULL and for text
    without letters."""
    names = sorted(profiles)
    matrix = np.array([profiles[n] for n in names], np.float32)

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        parts = [closest_languages(texts.iloc[i : i + 256].tolist(), names, matrix) for i in range(0, len(texts), 256)]
        return pd.DataFrame({"lang": [x for p in parts for x in p[0]], "score": np.concatenate([p[1] for p in parts] or [[]])})

    return identify(text)
