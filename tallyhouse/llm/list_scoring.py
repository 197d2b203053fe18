"""Score a block of queries against a page of vectors over their shared posting lists.

Both inputs are Arrow tables with ``vec_id``, ``embedding`` and ``lists`` columns. A query is scored
only against vectors in its own lists. Queries are batched to bound the size of each matrix product.
"""

import numpy as np
import pyarrow as pa

SCORES = "query_id BIGINT, vec_id BIGINT, score DOUBLE"

_ARROW_SCORES = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Maximum number of inner products held in memory at once.
_PRODUCTS = 2**22

# Maps each posting list id to the indices of its rows.
ListMembers = dict[int, np.ndarray]


def as_matrix(table: pa.Table, width: int) -> np.ndarray:
    """Return the embeddings as a float64 matrix, truncated or zero-padded to ``width`` columns."""
    vectors = table["embedding"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def compute_top_k_scores(
    block: pa.Table, page: pa.Table, width: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` distinct vectors with exact scores; ties go to the smaller id."""
    vectors = as_matrix(page, width)
    vectors_by_list = _group_rows_by_list(page)
    vec_ids = page["vec_id"].to_numpy()
    max_abs_per_dim = np.abs(vectors).max(axis=0, initial=0)
    batch_size = max(_PRODUCTS // max(page.num_rows, width), 1)
    results = [_ARROW_SCORES.empty_table()]
    for offset in range(0, block.num_rows, batch_size):
        batch = block.slice(offset, batch_size)
        queries = as_matrix(batch, width)
        # Matrix product rounding varies by tile, so use it only to select candidates within a
        # tolerance. Final scores are summed in dimension order so that replicas agree exactly.
        tolerance = 1e-12 * np.abs(queries) @ max_abs_per_dim
        query_idx, vector_idx = _find_candidate_pairs(
            queries, _group_rows_by_list(batch), vectors, vectors_by_list, tolerance, k
        )
        scores = np.zeros(len(query_idx))
        for dim in range(width):
            scores += queries[query_idx, dim] * vectors[vector_idx, dim]
        top_k = np.lexsort((vec_ids[vector_idx], -scores, query_idx))[
            _rank_within_groups(query_idx) < k
        ]
        columns = [
            batch["vec_id"].to_numpy()[query_idx[top_k]],
            vec_ids[vector_idx[top_k]],
            scores[top_k],
        ]
        results.append(pa.table(columns, schema=_ARROW_SCORES))
    return pa.concat_tables(results)


def _group_rows_by_list(table: pa.Table) -> ListMembers:
    lists = table["lists"].combine_chunks()
    list_ids = lists.flatten().to_numpy()
    row_idx = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    order = np.argsort(list_ids, kind="stable")
    unique_ids, group_starts = np.unique(list_ids[order], return_index=True)
    return dict(zip(unique_ids.tolist(), np.split(row_idx[order], group_starts[1:])))


def _find_candidate_pairs(
    queries: np.ndarray,
    queries_by_list: ListMembers,
    vectors: np.ndarray,
    vectors_by_list: ListMembers,
    tolerance: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct index pairs within ``tolerance`` of each query's top ``k``, sorted by query."""
    thresholds = np.full(len(queries), -np.inf)
    pair_keys = [np.zeros(0, int)]
    pair_scores = [np.zeros(0)]
    for list_id in queries_by_list.keys() & vectors_by_list.keys():
        query_rows = queries_by_list[list_id]
        vector_rows = vectors_by_list[list_id]
        approx_scores = queries[query_rows] @ vectors[vector_rows].T
        if len(vector_rows) >= k:
            thresholds[query_rows] = np.fmax(
                thresholds[query_rows], np.partition(approx_scores, -k, axis=1)[:, -k]
            )
        query_idx, vector_idx = np.nonzero(
            approx_scores >= (thresholds - tolerance)[query_rows, None]
        )
        pair_keys.append(query_rows[query_idx] * len(vectors) + vector_rows[vector_idx])
        pair_scores.append(approx_scores[query_idx, vector_idx])

    unique_keys, first_idx = np.unique(np.concatenate(pair_keys), return_index=True)
    (query_idx, vector_idx), approx_scores = (
        np.divmod(unique_keys, len(vectors)),
        np.concatenate(pair_scores)[first_idx],
    )
    kth_idx = np.lexsort((-approx_scores, query_idx))[
        _rank_within_groups(query_idx) == k - 1
    ]
    thresholds[query_idx[kth_idx]] = approx_scores[kth_idx]
    is_candidate = approx_scores >= (thresholds - tolerance)[query_idx]
    return query_idx[is_candidate], vector_idx[is_candidate]


def _rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based position among the equal entries of a sorted array."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)
