"""Language identification by compression.

Each language is a zstandard dictionary of raw text. A text is compressed with
every dictionary; the language whose dictionary makes it smallest is the
closest. If the next one comes near, the decision is rejected as too narrow.
"""

from __future__ import annotations

import re

import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwatch.llm.rows import map_rows

#: Texts are compressed in pieces of this many bytes, so that the dictionary tells in long texts too.
PIECE_BYTES = 4096
_WORDS = re.compile(r"[^\W\d_]+")


def letters_only(text: str) -> str:
    """Lower-cased runs of letters, each between single blanks; empty without a letter."""
    words = _WORDS.findall(text.lower())
    # Runs may consist of signs like ² alone, which are no letters.
    return f" {' '.join(words)} " if any(c.isalpha() for w in words for c in w) else ""


def learn_dictionaries(labelled: DataFrame, dictionary_bytes: int = 65_536, passage_chars: int = 2_000, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """One raw-text dictionary per language, the most frequent language first.

    The sample is bounded for each language: the opening passages with the
    smallest hashes of their letters, as many as fill `dictionary_bytes`.
    Passages with equal letters count once, however often they occur. Rows
    without text or language teach nothing; without others there are no languages.
    """
    rows = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    names = [r[0] for r in rows.groupBy(lang).count().orderBy(F.desc("count"), lang).collect()]
    wanted = 4 * dictionary_bytes // passage_chars + 16
    opening = rows.select(lang, F.substring(text, 1, passage_chars).alias("passage"))
    hashed = opening.withColumn("place", F.xxhash64(F.lower(F.regexp_replace("passage", r"\P{L}+", " "))))
    # Only hashes are shuffled to choose; the passages follow for the chosen ones.
    first = Window.partitionBy(lang).orderBy("place")
    chosen = hashed.select(lang, "place").distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= wanted)
    sampled = hashed.join(F.broadcast(chosen), [lang, "place"]).groupBy(lang, "n").agg(F.min("passage").alias("passage")).collect()
    passages: dict[str, dict[str, None]] = {name: {} for name in names}
    for row in sorted(sampled, key=lambda r: r.n):
        passages[row[lang]][letters_only(row.passage)] = None
    return {name: "".join(parts).encode("utf-8", "replace")[:dictionary_bytes] for name, parts in passages.items() if any(parts)}


class CompressionClassifier:
    """Compares a text's compressed size under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 9):
        self.compressors = []
        for name, content in dictionaries.items():
            settings = zstandard.ZstdCompressionParameters.from_level(level, source_size=PIECE_BYTES, dict_size=len(content), write_content_size=False)
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(level=level)
            self.compressors.append((name, zstandard.ZstdCompressor(dict_data=shared, compression_params=settings)))

    def closest(self, text: str | None) -> tuple[str | None, float]:
        """The closest language and by which share of its size the next one is larger; None without a letter."""
        data = letters_only(text or "").encode("utf-8", "replace")
        if not self.compressors or not data:
            return None, 0.0
        pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = [(sum(len(c.compress(p)) for p in pieces), n) for n, (_, c) in enumerate(self.compressors)]
        (size, best), following = (ordered := sorted(sizes))[0], ordered[1:2]
        return self.compressors[best][0], 1 - size / following[0][0] if following else 1.0


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.02, key: str = "doc_id", text: str = "text", keep: tuple[Column, ...] = ()) -> DataFrame:
    """One row per document: key, closest, margin, language, and the columns `keep`.

    closest is null if the text is null or has no letter; language is that
    name too, but null where the margin to the next language is below
    `min_margin`. Of languages with equal sizes the first in `dictionaries` wins,
    with margin 0. Repeated rows each keep their row.
    """

    def start():
        classifier = CompressionClassifier(dictionaries)

        def convert(keys, texts, *kept):
            found = [classifier.closest(t) for t in texts]
            return [keys, [name for name, _ in found], [margin for _, margin in found], [name if margin >= min_margin else None for name, margin in found], *kept]

        return convert

    rows = docs.select(key, text, *keep)
    kept = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[2:])
    return map_rows(rows, f"`{key}` {rows.schema[key].dataType.simpleString()}, closest string, margin double, language string{kept}", start)
