"""Latent semantic retrieval: TF-IDF passage vectors, randomised SVD, and cosine search in the latent space.

A passage is two adjacent blocks of words, so consecutive passages overlap by half. Words are hashed into a
fixed number of terms, and a term's frequency in a passage is the number of its blocks that contain the term.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plinth.functions.sql import project
from plinth.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    offsets_to_row_indices,
    concat_ranges,
    chunk_by_bytes,
    value_counts_per_row,
)
from plinth.llm.frames import READABLE_TEXT, Store, sum_batches
from plinth.llm.words import ALPHANUMERIC, Words, fold, split_words

BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS

# Term 0 is reserved for padding.
NUM_TERM_BUCKETS = 2**20

# Cap the IDF of terms that occur in fewer than one in this many documents. Otherwise the words of a
# frequently leaked passage would have negligible weight compared with the surrounding words.
_RARE_TERM_THRESHOLD = 100

# A query with fewer words than this covers too little of a passage, so its cosines are scaled up to compensate.
_SHORT_TEXT_WORDS = 24

# Thai, Lao, Burmese, Khmer, Chinese and Japanese are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPT_PATTERN = r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{9FFF}\x{20000}-\x{3FFFF}]"

# The vocabulary is the query passages' terms plus this many of the most frequent corpus terms.
_NUM_COMMON_TERMS = 4096

# Randomised SVD settings: extra dimensions beyond the target rank, and the number of refinement passes.
_OVERSAMPLING = 16
_POWER_ITERATIONS = 1

# Sketch directions with an eigenvalue below this fraction of the largest are dropped as rounding error.
_ROUNDING_TOLERANCE = 1e-5

# Minimum dimensionality of a widened space, and the number of random vectors shared by out-of-vocabulary terms.
_SKETCH_WIDTH = 256
_SHARED_ROWS = 2**14

_PASSAGES_PER_TASK = 2048
_PASSAGES_PER_BATCH = 512
_PASSAGES_PER_SUM = 4096

# Double-precision operations make several copies of a matrix, so they process this many terms at a time.
_TERMS_PER_BATCH = 1024


class Passages(NamedTuple):
    """Passages of a batch of texts. Passage i consists of blocks first_block[i] and first_block[i] + 1."""

    blocks: np.ndarray
    first_block: np.ndarray
    text: np.ndarray
    first_word: np.ndarray

    def terms(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        first_blocks = self.first_block[indices]
        return np.hstack([self.blocks[first_blocks], self.blocks[first_blocks + 1]])


class TermWeights(NamedTuple):
    passages: int
    idf: np.ndarray
    common: np.ndarray
    # Negative log of each term's unigram probability in the corpus, in nats.
    surprisal: np.ndarray


class LatentSpace(NamedTuple):
    """Fitted model that projects passages into the latent space."""

    idf: np.ndarray
    row_of_term: np.ndarray
    # One row per term: its right singular vector components scaled by IDF. Out-of-vocabulary terms map to the zero row 0.
    term_vectors: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Project the passages' L2-normalised TF-IDF vectors into the latent space."""
        embeddings = np.empty(
            (len(passages.text), self.term_vectors.shape[1]), np.float32
        )
        for start in range(0, len(embeddings), _PASSAGES_PER_BATCH):
            chunk = slice(start, start + _PASSAGES_PER_BATCH)
            first_blocks = passages.first_block[chunk]
            block_vectors = _gather_sum_rows(
                self.term_vectors,
                self.row_of_term[
                    passages.blocks[first_blocks[0] : first_blocks[-1] + 2]
                ],
            )
            norms = _compute_tfidf_norms(passages.terms(chunk), self.idf)
            np.divide(
                (block_vectors[:-1] + block_vectors[1:])[
                    first_blocks - first_blocks[0]
                ],
                norms[:, None],
                out=embeddings[chunk],
            )
        return embeddings

    def targets(self, sought: Passages) -> np.ndarray:
        """Return one vector per query passage whose dot product with a passage embedding gives their cosine score.

        The score is the cosine between the passage and the query's projection, divided by the query's own cosine
        with that projection. An exact copy therefore scores 1, however much the SVD truncation discards.
        """
        embeddings = self.embed(sought)
        squared_norms = np.maximum((embeddings**2).sum(1, keepdims=True), 1e-9)
        is_whole_text = np.bincount(sought.text)[sought.text] == 1
        short_text_boost = np.sqrt(
            np.maximum(
                is_whole_text * _SHORT_TEXT_WORDS / (sought.terms() > 0).sum(1), 1
            ),
            dtype=np.float32,
        )
        return embeddings * short_text_boost[:, None] / squared_norms

    def widened(self) -> Self:
        """Return a space that supports query passages it was not fitted on.

        For unseen passages, the singular vectors capture little beyond frequent words. To compensate, each term's
        norm lost to truncation is added back in a random direction, which preserves cosines up to a small error.
        """
        vocab_size, rank = self.term_vectors.shape
        row_idf = np.full(vocab_size + _SHARED_ROWS, self.idf.max())
        row_idf[:vocab_size] = self.idf[np.append(0, np.flatnonzero(self.row_of_term))]
        vectors = np.pad(
            self.term_vectors, [(0, _SHARED_ROWS), (0, max(_SKETCH_WIDTH - rank, 0))]
        )
        residual_energy = np.maximum(row_idf**2 - (vectors**2).sum(1), 0)
        signs = np.random.default_rng(0).choice(np.float32([-1, 1]), vectors.shape)
        oov_rows = (
            vocab_size + np.arange(NUM_TERM_BUCKETS, dtype=np.int32) % _SHARED_ROWS
        )
        term_index = np.where(self.row_of_term > 0, self.row_of_term, oov_rows)
        term_index[0] = 0
        return LatentSpace(
            self.idf,
            term_index,
            vectors + signs * np.sqrt(residual_energy / vectors.shape[1])[:, None],
        )


def iter_similar_passages(
    embeddings: np.ndarray, query_vectors: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (passage indices, query indices, cosines) for pairs scoring at least `min_cosine`."""
    for start in range(0, len(embeddings), _PASSAGES_PER_BATCH):
        cosines = embeddings[start : start + _PASSAGES_PER_BATCH] @ query_vectors.T
        if len(matched_rows := np.flatnonzero(cosines.max(1) >= min_cosine)):
            row, query_idx = np.nonzero(cosines[matched_rows] >= min_cosine)
            yield start + matched_rows[row], query_idx, np.minimum(
                cosines[matched_rows[row], query_idx], 1
            )


def tokenize_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, with one word per character for scripts without spaces."""
    normalized = fold(texts)
    if flatten_bytes(normalized)[0].max(initial=0) >= 0xE0:
        normalized = pc.replace_substring_regex(
            normalized, _UNSPACED_SCRIPT_PATTERN, r" \0 "
        )
    return split_words(normalized, ALPHANUMERIC)


def hashes_to_term_ids(hashes: np.ndarray) -> np.ndarray:
    return np.maximum((hashes & np.uint64(NUM_TERM_BUCKETS - 1)).astype(np.int32), 1)


def split_passages(words: Words) -> Passages:
    """Split texts into overlapping passages. A text of up to PASSAGE_WORDS words gives one; a text with no words gives none."""
    word_counts = np.diff(words.bounds)
    passage_counts = _count_passages(words)
    block_counts = passage_counts + (passage_counts > 0)
    block_offsets = lengths_to_offsets(block_counts)
    blocks = np.zeros((block_offsets[-1], BLOCK_WORDS), np.int32)
    blocks.ravel()[concat_ranges(BLOCK_WORDS * block_offsets[:-1], word_counts)] = (
        hashes_to_term_ids(words.hashes)
    )
    blocks.sort()
    blocks[:, 1:] *= blocks[:, 1:] != blocks[:, :-1]
    text_idx = offsets_to_row_indices(lengths_to_offsets(passage_counts))
    position = concat_ranges(0, passage_counts)
    return Passages(
        blocks,
        block_offsets[text_idx] + position,
        text_idx,
        words.bounds[text_idx] + BLOCK_WORDS * position,
    )


def compute_term_weights(docs: DataFrame) -> TermWeights:
    """Compute the corpus's passage count, per-term IDF and surprisal, and most common terms."""

    def count_frequencies(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros((2, NUM_TERM_BUCKETS), np.int64)
        for chunk in chunk_by_bytes(batch["text"]):
            words = tokenize_words(batch["text"][chunk])
            terms, _, term_counts = value_counts_per_row(
                hashes_to_term_ids(words.hashes), words.bounds
            )
            np.add.at(counts[0], terms, 1)
            np.add.at(counts[1], terms, term_counts)
            counts[1, 0] += _count_passages(words).sum()
        counts[0, 0] = len(batch)
        return counts

    doc_freqs, term_freqs = sum_batches(
        project(docs, text=READABLE_TEXT),
        count_frequencies,
        np.zeros((2, NUM_TERM_BUCKETS), np.int64),
    )
    idf = np.empty(NUM_TERM_BUCKETS, np.float32)
    surprisal = np.empty(NUM_TERM_BUCKETS, np.float32)
    n_words = term_freqs[1:].sum()
    for chunk in _chunk_slices(NUM_TERM_BUCKETS):
        idf[chunk] = 1 + np.log(
            np.minimum(
                (doc_freqs[0] + 1) / (doc_freqs[chunk] + 1), _RARE_TERM_THRESHOLD
            ),
            dtype=np.float32,
        )
        surprisal[chunk] = np.log(
            (n_words + 1) / (term_freqs[chunk] + 1), dtype=np.float32
        )
    idf[0] = surprisal[0] = 0
    seen_terms = np.flatnonzero(doc_freqs)
    common_terms = seen_terms[
        np.argsort(-doc_freqs[seen_terms], kind="stable")[:_NUM_COMMON_TERMS]
    ]
    return TermWeights(int(term_freqs[0]), idf, common_terms, surprisal)


def fit_space(
    sought: Passages, docs: DataFrame, weights: TermWeights, rank: int, store: Store
) -> LatentSpace:
    """Fit the latent space on the query and corpus passages, capping the corpus's total weight at that of the queries."""
    terms = sought.terms()
    vocabulary = np.union1d(np.append(weights.common, 0), terms)
    query_df = project(
        docs.sparkSession.createDataFrame(
            pa.table({"terms": _terms_to_list_array(terms)})
        ),
        "terms",
        mass="1D",
    )
    passages_df = store(
        query_df.repartition(math.ceil(len(terms) / _PASSAGES_PER_TASK))
    )

    corpus_weight = min(len(terms) / max(weights.passages, 1), 1.0)
    corpus_sketch = compute_nystrom_sketch(docs, weights.idf, vocabulary, rank)
    corpus_sketch *= math.sqrt(corpus_weight)
    vectors = compute_right_singular_vectors(
        passages_df, weights.idf, vocabulary, rank, corpus_sketch
    )
    vectors *= weights.idf[vocabulary, None]
    return LatentSpace(weights.idf, _build_term_index(vocabulary), vectors)


def compute_nystrom_sketch(
    docs: DataFrame, idf: np.ndarray, vocabulary: np.ndarray, rank: int
) -> np.ndarray:
    """Compute a low-rank sketch C of the normalised TF-IDF matrix A of all corpus passages, in a single scan.

    C^T C is the Nystrom approximation of A^T A (Tropp et al., 2017). It is exact on the random subspace that
    `compute_right_singular_vectors` starts from, and exact everywhere if that subspace spans the vocabulary.
    """
    basis = _random_orthonormal_basis(vocabulary, rank)
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (idf, _build_term_index(vocabulary), idf[vocabulary, None] * basis)
    )

    def compute_partial_product(batch: pa.RecordBatch) -> np.ndarray:
        idf, term_index, term_vectors = broadcast.value
        product = np.zeros_like(term_vectors)
        for text_chunk in chunk_by_bytes(batch["text"]):
            passages = split_passages(tokenize_words(batch["text"][text_chunk]))
            for start in range(0, len(passages.text), _PASSAGES_PER_SUM):
                chunk = slice(start, start + _PASSAGES_PER_SUM)
                first_blocks = passages.first_block[chunk]
                rows = term_index[
                    passages.blocks[first_blocks[0] : first_blocks[-1] + 2]
                ]
                positions = first_blocks - first_blocks[0]
                # Adjacent blocks from different texts do not form a passage, so they get zero weight.
                scales = np.zeros((len(rows) - 1, 1), np.float32)
                scales[positions, 0] = (
                    _compute_tfidf_norms(passages.terms(chunk), idf) ** -2
                )
                block_vectors = _gather_sum_rows(term_vectors, rows)
                projections = (block_vectors[:-1] + block_vectors[1:]) * scales
                block_vectors[:-1], block_vectors[-1] = projections, 0
                block_vectors[1:] += projections
                _scatter_add_rows(product, rows, block_vectors)
        return product

    sums = sum_batches(
        project(docs, text=READABLE_TEXT),
        compute_partial_product,
        np.zeros(basis.shape, np.float32),
    )
    broadcast.destroy()

    def apply_idf(chunk: slice) -> np.ndarray:
        return idf[vocabulary[chunk], None] * sums[chunk].astype(float)

    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(basis[chunk].T @ apply_idf(chunk) for chunk in _chunk_slices(len(basis)))
    )
    is_significant = eigenvalues > _ROUNDING_TOLERANCE * eigenvalues.max(initial=0)
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    sketch = sums[:, : is_significant.sum()]
    for chunk in _chunk_slices(len(basis)):
        sketch[chunk] = apply_idf(chunk) @ whitening
    return sketch.T


def compute_right_singular_vectors(
    passages_df: DataFrame,
    idf: np.ndarray,
    vocabulary: np.ndarray,
    rank: int,
    sketch: np.ndarray | None = None,
) -> np.ndarray:
    """Compute the passage matrix A's top right singular vectors by randomised SVD (Halko, Martinsson and Tropp, 2011).

    Each row of A is the normalised TF-IDF vector of a passage's `terms`, scaled by the square root of its `mass`.
    Columns follow the sorted `vocabulary`. The rows stay on the executors: each pass sums their partial products
    of A^T A with a tall-skinny matrix. If given, `sketch` is treated as additional rows of A.
    """

    def multiply_by_gram(matrix: np.ndarray) -> np.ndarray:
        broadcast = passages_df.sparkSession.sparkContext.broadcast((idf, matrix))

        def compute_partial_product(batch: pa.RecordBatch) -> np.ndarray:
            idf, matrix = broadcast.value
            terms = batch["terms"].flatten().to_numpy().reshape(-1, PASSAGE_WORDS)
            columns = np.searchsorted(vocabulary, terms, "right") - 1
            scales = np.sqrt(batch["mass"].to_numpy()) / _compute_tfidf_norms(
                terms, idf
            )
            values = (
                idf[terms] * (vocabulary[columns] == terms) * scales[:, None]
            ).astype(np.float32)
            product = np.zeros_like(matrix)
            for row_columns, row_values in zip(columns, values):
                update = np.outer(row_values, row_values @ matrix[row_columns])
                # Terms with nonzero values are unique within a block, so a single vectorised add is safe.
                for block in (
                    np.arange(BLOCK_WORDS),
                    np.arange(BLOCK_WORDS, PASSAGE_WORDS),
                ):
                    block = block[row_values[block] > 0]
                    product[row_columns[block]] += update[block]
            return product

        total = sum_batches(
            passages_df, compute_partial_product, np.zeros(matrix.shape, matrix.dtype)
        )
        broadcast.destroy()
        if sketch is not None:
            projections = sketch @ matrix
            for chunk in _chunk_slices(len(total)):
                total[chunk] += sketch.T[chunk] @ projections
        return total

    basis = _random_orthonormal_basis(vocabulary, rank)
    for _ in range(_POWER_ITERATIONS):
        basis = _orthonormalize(multiply_by_gram(basis))
    return (
        basis
        @ np.linalg.eigh(basis.T @ multiply_by_gram(basis))
        .eigenvectors[:, ::-1][:, :rank]
        .copy()
    )


def _count_passages(words: Words) -> np.ndarray:
    word_counts = np.diff(words.bounds)
    return np.where(word_counts > 0, np.maximum((word_counts - 1) // BLOCK_WORDS, 1), 0)


def _build_term_index(vocabulary: np.ndarray) -> np.ndarray:
    term_index = np.zeros(NUM_TERM_BUCKETS, np.int32)
    term_index[vocabulary] = np.arange(len(vocabulary))
    return term_index


def _random_orthonormal_basis(vocabulary: np.ndarray, rank: int) -> np.ndarray:
    """Return a seeded random basis, orthonormalised so that sketching with it does not amplify rounding error."""
    shape = len(vocabulary), min(rank + _OVERSAMPLING, len(vocabulary))
    return _orthonormalize(np.random.default_rng(0).standard_normal(shape, np.float32))


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Overwrite a tall-skinny matrix with the Q of its QR decomposition, using sequential TSQR (Demmel et al., 2012).

    The forward pass factors each chunk of rows stacked below the running R. The backward pass multiplies each
    chunk by the rotations that later steps applied to its R.
    """
    n_cols = matrix.shape[1]
    chunks = _chunk_slices(len(matrix), max(_TERMS_PER_BATCH, n_cols))
    r = matrix[:0]
    rotations = []
    for chunk in chunks:
        n_carried_rows = len(r)
        q, r = np.linalg.qr(np.vstack([r, matrix[chunk]]))
        rotations.append(q[:n_carried_rows].copy())
        matrix[chunk] = q[n_carried_rows:]
    accumulated = np.eye(n_cols)
    for chunk, rotation in zip(reversed(chunks), reversed(rotations)):
        matrix[chunk], accumulated = matrix[chunk] @ accumulated, rotation @ accumulated
    return matrix


def _chunk_slices(count: int, size: int = _TERMS_PER_BATCH) -> list[slice]:
    return [slice(start, start + size) for start in range(0, count, size)]


def _terms_to_list_array(terms: np.ndarray) -> pa.Array:
    return to_list_array(terms.ravel(), PASSAGE_WORDS * np.arange(len(terms) + 1))


def _gather_sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """For each row of `indices`, return the sum of the matrix rows it references."""
    total = matrix.take(indices[:, 0], 0)
    for column in indices.T[1:]:
        total += matrix.take(column, 0)
    return total


def _scatter_add_rows(
    matrix: np.ndarray, indices: np.ndarray, updates: np.ndarray
) -> None:
    """Add updates[i] in place to the matrix rows in indices[i], skipping row 0. The transpose of `_gather_sum_rows`."""
    source_rows, columns = np.nonzero(indices)
    target_rows = indices[source_rows, columns]
    source_rows = source_rows[np.argsort(target_rows, kind="stable")]
    counts = np.bincount(target_rows)
    offsets = lengths_to_offsets(counts)
    # Group target rows by their number of updates so that each group is summed in one vectorised operation.
    for count in np.unique(counts[counts > 0]):
        group_rows = np.flatnonzero(counts == count)
        matrix[group_rows] += updates.take(
            source_rows[offsets[group_rows, None] + np.arange(count)], 0
        ).sum(1)


def _compute_tfidf_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each passage's TF-IDF vector. A term in both blocks contributes 2^2 = 4 times its squared IDF."""
    terms = np.sort(terms)
    squared_idf = idf.take(terms) ** 2
    return np.sqrt(
        squared_idf.sum(1)
        + 2 * (squared_idf[:, 1:] * (terms[:, 1:] == terms[:, :-1])).sum(1)
    )
