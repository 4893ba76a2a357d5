from collections import defaultdict

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimsift.llm import queries
from claimsift.llm.packing import (
    Layout,
    best_fit_decreasing,
    pack_documents,
    write_packed,
)
from tests.support import final_plan


def extract_segments(sequences, layout):
    """Validate the packed matrices and yield ``(doc_id, offset, ids)`` for each segment."""
    ids = layout.matrix([row.input_ids for row in sequences]).tolist()
    position_ids = layout.matrix([row.position_ids for row in sequences]).tolist()
    assert (
        len({(row.shard, row.sequence) for row in sequences})
        == len(sequences)
        == len(ids)
    )
    for row, tokens, positions in zip(sequences, ids, position_ids):
        assert row.cu_seqlens[0] == 0 and row.cu_seqlens[-1] == row.n_tokens
        assert set(tokens[row.n_tokens :]) <= {layout.end_id} and not any(
            positions[row.n_tokens :]
        )
        bounds = zip(row.cu_seqlens, row.cu_seqlens[1:])
        for doc_id, offset, (start, end) in zip(
            row.doc_ids, row.doc_offsets, bounds, strict=True
        ):
            assert positions[start:end] == list(range(end - start))
            yield doc_id, offset, tokens[start:end]


def unpack_documents(segments, layout, tokenizer):
    documents = defaultdict(list)
    for doc_id, offset, ids in sorted(segments, key=lambda segment: segment[1]):
        assert offset == len(documents[doc_id]) and offset % layout.length == 0
        documents[doc_id] += ids
    assert all(ids.index(layout.end_id) == len(ids) - 1 for ids in documents.values())
    token_ids = pa.array([ids[:-1] for ids in documents.values()], pa.list_(pa.int32()))
    return dict(zip(documents, tokenizer.decode(token_ids).to_pylist()))


@settings(deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_assigns_each_segment_to_best_fit_sequence(case):
    length, sizes = case
    assignments = best_fit_decreasing(sizes, length)
    remaining = []
    for i in sorted(range(len(sizes)), key=lambda n: -sizes[n]):
        if not any(capacity >= sizes[i] for capacity in remaining):
            remaining.append(length)
        assert remaining[assignments[i]] == min(
            capacity for capacity in remaining if capacity >= sizes[i]
        )
        remaining[assignments[i]] -= sizes[i]


def test_packs_boundary_lengths_across_multiple_batches(docs_of, byte_tokenizer):
    layout = Layout.of(byte_tokenizer, 8)
    texts = [" a" * n for n in range(40)] + ["forged <|endoftext|> end, é😀"]
    packed_df = pack_documents(
        docs_of(texts).coalesce(1), byte_tokenizer, layout, pool_tokens=100
    )
    segments = extract_segments(packed_df.collect(), layout)
    assert unpack_documents(segments, layout, byte_tokenizer) == dict(enumerate(texts))
    assert "Exchange" not in final_plan(packed_df)


def test_handles_edge_case_rows(odd_docs, byte_tokenizer, tmp_path):
    layout = Layout.of(byte_tokenizer)
    segments = list(
        extract_segments(
            pack_documents(odd_docs, byte_tokenizer, layout).collect(), layout
        )
    )
    first, second = (segment for segment in segments if segment[0] == 6)
    assert first == second
    segments.remove(second)
    expected = {row.doc_id: row.text or "" for row in odd_docs.collect()}
    assert unpack_documents(segments, layout, byte_tokenizer) == expected
    empty_df = pack_documents(odd_docs.limit(0), byte_tokenizer, layout)
    assert write_packed(empty_df, str(tmp_path / "packed")).isEmpty()


def test_packed_corpus_is_lossless_and_dense(spark, data_dir, duck, byte_tokenizer):
    layout = Layout.of(byte_tokenizer)
    sequences = queries.packed_sequences(spark, data_dir).collect()
    expected = dict(duck.sql("SELECT doc_id, text FROM documents").fetchall())
    assert (
        unpack_documents(extract_segments(sequences, layout), layout, byte_tokenizer)
        == expected
    )
    assert (
        sum(row.n_tokens for row in sequences) > 0.95 * len(sequences) * layout.length
    )
