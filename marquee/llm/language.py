"""Compression-based language identification: a text compresses best with the dictionary for its own language."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    floor,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from marquee.llm.frames import with_computed_columns, sanitize_text
from marquee.llm.text import (
    LETTER,
    byte_classes,
    class_table,
    flatten,
    to_list_array,
    extract_byte_runs,
)
from marquee.operators.ordering import top_n

UNDETERMINED = "und"

# Compress in fixed-size windows. Otherwise a long text would mostly match against itself instead of the dictionary.
_WINDOW_BYTES = 4096
# Zstandard stores poorly compressible windows raw, regardless of the dictionary. Leading spaces prevent that.
_PADDING = b" " * 32


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor tuned for short matches, since texts share only words and subwords with a dictionary."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=5,
        search_log=3,
        hash_log=17,
        chain_log=17,
        window_log=20,
        write_content_size=False,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)


def _normalize_letters(texts: pa.Array, class_lookup: np.ndarray) -> list[bytes]:
    """Lowercase each text and join its runs of letters with single spaces."""
    data, offsets = flatten(pc.utf8_lower(texts))
    letter_runs = to_list_array(
        *extract_byte_runs(data, offsets, byte_classes(data, class_lookup) == LETTER)
    )
    return pc.binary_join(letter_runs.cast(pa.list_(pa.binary())), b" ").to_pylist()


def _compressed_sizes(texts: list[bytes], dictionary: bytes) -> list[int]:
    compress = _make_compressor(dictionary).compress
    overhead = len(compress(_PADDING))

    def compressed_size(text: bytes) -> int:
        windows = (
            text[start : start + _WINDOW_BYTES]
            for start in range(0, len(text), _WINDOW_BYTES)
        )
        return sum(
            max(len(compress(_PADDING + window + b" ")) - overhead, 1)
            for window in windows
        )

    return [compressed_size(text) for text in texts]


def _select_language(
    texts: list[bytes], dictionaries: Mapping[str, bytes]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's best-compressing language, its compressed size, and the second-best size.

    If there is only one language, it is compared against a padding-only baseline dictionary.
    """
    languages = list(dictionaries) or [UNDETERMINED]
    contents = [dictionaries.get(language, _PADDING) for language in languages] + [
        _PADDING
    ] * (len(languages) == 1)
    sizes = np.array(
        [_compressed_sizes(texts, content) for content in contents]
    ).reshape(len(contents), -1)
    best_idx = sizes[: len(languages)].argmin(axis=0)
    text_idx = np.arange(len(texts))
    best_sizes = sizes[best_idx, text_idx]
    sizes[best_idx, text_idx] = np.iinfo(sizes.dtype).max
    return (
        np.array(languages, object)[best_idx],
        best_sizes,
        np.maximum(sizes.min(axis=0), best_sizes),
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one Zstandard raw-content dictionary per language, most frequent language first."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        label_col: str = "lang",
        documents_per_language: int = 1000,
        dictionary_bytes: int = 2**16,
        max_languages: int = 256,
    ) -> LanguageIdentifier:
        """Train on the full ``text`` of up to ``documents_per_language`` documents per language.

        Words are maximal runs of letters, as in ``identify``. Each dictionary holds up to ``dictionary_bytes`` of the
        words with the highest document frequency, most frequent last, where matches are cheapest to encode. That limit
        bounds model size and per-task memory, not text length. Unlabelled rows are ignored and texts are deduplicated.
        Raises ``ValueError`` if there are more than ``max_languages`` distinct labels.
        """
        labelled = docs.select(
            col(label_col).cast("string").alias("lang"), "doc_id", "text"
        ).dropna(subset="lang")
        counts = labelled.groupBy("lang").count().limit(max_languages + 1).collect()
        if len(counts) > max_languages:
            raise ValueError(f"{label_col} has more than {max_languages} values")
        if not counts:
            return cls({})

        # Downsample by hash first, so that ranking processes at most about twice the sample size.
        rates = create_map(
            *(
                lit(x)
                for lang, count in counts
                for x in (lang, 2 * documents_per_language / count)
            )
        )
        uniform_hash = (
            pmod(xxhash64(coalesce(col("doc_id").cast("string"), "text")), lit(2**53))
            / 2**53
        )
        downsampled = (
            labelled.where(uniform_hash < rates[col("lang")])
            .select("lang", sanitize_text().alias("text"))
            .distinct()
        )
        sample = top_n(
            downsampled, ["lang"], [xxhash64("text")], documents_per_language
        )

        words = regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0)
        doc_freq = (
            sample.select("lang", explode(array_distinct(words)).alias("word"))
            .groupBy("lang", "word")
            .count()
        )
        # On frequency ties, rank very long tokens last so that one outlier cannot displace thousands of real words.
        word_bytes = octet_length("word") + 1
        freq_window = Window.partitionBy("lang").orderBy(
            desc("count"), floor(word_bytes / 256), xxhash64("word")
        )
        top_words = doc_freq.withColumn(
            "end", F.sum(word_bytes).over(freq_window)
        ).where(col("end") <= dictionary_bytes)
        sorted_words = sort_array(collect_list(struct("end", "word")), asc=False)[
            "word"
        ]
        contents = dict(
            top_words.groupBy("lang").agg(array_join(sorted_words, " ")).collect()
        )
        languages = [
            lang
            for lang, count in sorted(counts, key=lambda row: (-row[1], row[0]))
            if lang in contents
        ]
        return cls(
            {lang: f" {contents[lang]}".encode() + _PADDING for lang in languages}
        )

    def identify(self, docs: DataFrame, min_margin: float = 0.01) -> DataFrame:
        """Classify each full ``text``, adding or replacing ``lang_pred``, ``score``, ``margin`` and ``rejected``.

        ``margin`` is the fraction of bytes the best language saves over the second best. Rows with a margin below
        ``min_margin`` are marked ``rejected`` but keep their prediction. ``score`` increases from 0 to 1 with the
        margin and is 0.5 at ``min_margin``. Ties have zero margin and resolve to the more frequent language.

        If a text is null or has no letters, or the model has no languages, the row is rejected as ``und`` with score 0.
        Rows are scored independently, including duplicates, without a shuffle. Empty input returns no rows.
        """
        if min_margin <= 0:
            raise ValueError("min_margin must be positive")
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (dict(self.dictionaries), class_table())
        )

        def classify_batch(texts: pa.Array) -> tuple:
            dictionaries, class_lookup = broadcast_model.value
            normalized = _normalize_letters(texts, class_lookup)
            languages, best_sizes, second_best_sizes = _select_language(
                normalized, dictionaries
            )
            languages[[not text for text in normalized]] = UNDETERMINED
            margin = (second_best_sizes - best_sizes) / np.maximum(second_best_sizes, 1)
            return (
                languages,
                margin / (margin + min_margin),
                margin,
                margin < min_margin,
            )

        return with_computed_columns(
            docs,
            sanitize_text(),
            classify_batch,
            "lang_pred string, score double, margin double, rejected boolean",
        )
