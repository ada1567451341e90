"""Compare chunk-deduplicated tokenization with the reference libraries run on full texts."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, make_document_rows
from tests.support import assert_same_rows, collect_sorted_tuples
from trendloom.llm.byte_pairs import BytePairTokenizer
from trendloom.llm.chunks import ChunkTokenCache, split_chunks, resolve_tokenizer_path
from trendloom.llm.queries import SENTENCE_PIECE_FILE
from trendloom.llm.sentence_pieces import SentencePieceTokenizer

TEXT_FRAGMENTS = [*"    ab1.,!'\n\t\r▁é日😀  \x85", "the", "'s", "<|endoftext|>"]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def pieces(spark):
    return SentencePieceTokenizer(spark, resolve_tokenizer_path(SENTENCE_PIECE_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(SENTENCE_PIECE_FILE))
    )


@settings(max_examples=40, deadline=None, database=None)
@given(edge_case_texts)
def test_byte_pair_ids_match_reference(byte_pairs, library_ids, texts):
    assert [
        "".join(chunks) for chunks in split_chunks(pa.array(texts)).to_pylist()
    ] == texts
    ids, offsets = byte_pairs.encoder()(pa.array(["sliced off", *texts])[1:])
    assert pa.LargeListArray.from_arrays(offsets, ids).to_pylist() == list(
        map(library_ids, texts)
    )


@pytest.mark.parametrize("max_shared_chunks", [0, 30, 2**19])
def test_sentence_piece_ids_and_decoded_texts_match_reference(
    pieces, library, documents, max_shared_chunks
):
    rng = random.Random(13)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(2_000)
    ]
    rows = make_document_rows(texts) + make_document_rows(texts[:8])
    expected_ids = [
        (doc_id, library.encode(text or "", add_eos=True)) for doc_id, text, *_ in rows
    ]
    encoded_df = pieces.encode(
        documents(rows), round_trip=True, max_shared_chunks=max_shared_chunks
    )
    assert_same_rows(
        encoded_df, [(*row, library.decode(row[1])) for row in expected_ids]
    )


def test_stored_ids_decode_to_original_texts(pieces, documents, frame):
    rows = make_document_rows(["Héllo,  wörld 😀\n", "", None])
    encoded_df = pieces.encode(documents(rows), add_start=True, add_end=False)
    assert [row.ids[0] for row in encoded_df.collect()] == [pieces.start_id] * 3
    null_ids_df = frame("doc_id bigint, ids array<int>", [(1, None), (2, [None])])
    expected = [(doc_id, text or "") for doc_id, text, *_ in rows] + [(1, ""), (2, "")]
    assert_same_rows(pieces.decode(encoded_df.union(null_ids_df)), expected)
    assert pieces.decode(pieces.encode(documents([]))).isEmpty()


def test_chunk_table_contains_distinct_frequent_chunks(pieces, library, documents):
    table = pieces.chunk_table(
        documents(make_document_rows(["to be or not to be", "be"])), max_chunks=2
    )
    assert collect_sorted_tuples(table) == [
        (" be", library.encode("be")),
        (" to", library.encode("to")),
    ]


def test_cache_segments_each_chunk_once():
    segmented_chunks = []

    def segment(chunks):
        segmented_chunks.extend(chunks.to_pylist())
        return pa.array(
            [[len(chunk)] for chunk in chunks.to_pylist()], pa.list_(pa.int32())
        )

    cache = ChunkTokenCache(segment)
    assert cache.encode(pa.array(["a bb bb", "a"])).to_pylist() == [[1, 3, 3], [1]]
    assert cache.encode(pa.array(["a ccc bb"])).to_pylist() == [[1, 4, 3]]
    assert segmented_chunks == ["a", " bb", " ccc"]


def test_rejects_vocabulary_that_cannot_be_chunked(spark):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        BytePairTokenizer(spark, resolve_tokenizer_path("word_bpe_49k.json"), end_id=0)
