import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from starloom.llm import rans, tokens
from starloom.llm.files import CorruptDataError
from starloom.llm.queries import read_table, token_file_contents
from starloom.llm.token_files import read_token_files, write_token_files
from starloom.llm.tokens import Vocabulary
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    sort_rows,
    reference_token_ids,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
TEXT_FRAGMENTS = [
    *"aZ9'.,!é́Σİ東😀 \n\t\r\x1c\x7f\x85\xa0\u1680\u2009\u2028\u205f\u3000",
    "'s",
    "  ",
    "the",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += [*'óÉß×÷"#$&(-/:?<', "\nA", "ó.", ".\n"]


def generate_skewed_ids(size):
    return (np.random.default_rng(size).zipf(1.3, size) % 70_000).astype("<u4")


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_per_word_tokenization_matches_full_text_tokenization(spark, name):
    vocabulary = Vocabulary(spark, get_tokenizer_path(name), 1)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_ids_match(texts):
        ids, lengths = vocabulary.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected

    assert_ids_match()


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_simple_word_fast_path_matches_reference_ids(spark, name):
    assert tokens._infer_character_mapping(
        Tokenizer.from_file(get_tokenizer_path(name))
    )
    texts = [
        f"{char}in{char} {char} Stra{char}e word{char}"
        for char in map(chr, range(0x180))
    ]
    ids, _ = Vocabulary(spark, get_tokenizer_path(name), 1).encode(pa.array(texts))
    assert ids.tolist() == [
        token_id
        for expected in reference_token_ids(name, texts, 1)
        for token_id in expected
    ]


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: tokenizer.add_tokens(["lass"]),
        lambda tokenizer: setattr(
            tokenizer, "normalizer", normalizers.Replace("ss", "z")
        ),
        lambda tokenizer: setattr(
            tokenizer,
            "pre_tokenizer",
            pre_tokenizers.Split(Regex("[a-z]{2}"), "isolated"),
        ),
    ],
    ids=["added token", "replaced pair", "split word"],
)
def test_tokenizer_with_intra_word_rules_skips_fast_path(spark, tmp_path, change):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    change(tokenizer)
    tokenizer.save(str(tmp_path / "changed.json"))
    ids, _ = Vocabulary(spark, str(tmp_path / "changed.json"), 1).encode(
        pa.array(["two glasses"])
    )
    assert ids.tolist() == [*tokenizer.encode("two glasses").ids, 1]


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_characters_adjacent_to_newlines_and_punctuation_match_reference_ids(
    spark, name
):
    texts = [
        f"{char}\n{char}.\n\n{char}, a{char}... b\n{char}a{char}\n"
        for char in map(chr, range(0x180))
    ]
    ids, _ = Vocabulary(spark, get_tokenizer_path(name), 1).encode(pa.array(texts))
    assert ids.tolist() == [
        token_id
        for expected in reference_token_ids(name, texts, 1)
        for token_id in expected
    ]


def test_splits_newlines_and_punctuation_from_simple_words():
    text = "Un café,\nÉl habló.\nOK?! 2×.".encode()
    content = np.frombuffer(text, np.uint8)
    words = [
        word.tobytes().decode()
        for word in np.split(content, np.sort(tokens._find_word_boundaries(content)))
    ]
    assert words == [
        "Un",
        " café",
        ",",
        "\n",
        "Él",
        " habló",
        ".",
        "\n",
        "OK",
        "?!",
        " 2×.",
    ]


@pytest.mark.parametrize("added", ["New York", "node.js", "end\nstart"])
def test_multi_word_added_token_is_not_split(spark, tmp_path, added):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.add_tokens([added])
    tokenizer.save(str(tmp_path / "added.json"))
    ids, _ = Vocabulary(spark, str(tmp_path / "added.json"), 1).encode(
        pa.array([f"See {added} here"])
    )
    assert ids.tolist() == [*tokenizer.encode(f"See {added} here").ids, 1]


def test_word_cache_eviction_does_not_change_ids(spark, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 8000)
    vocabulary = Vocabulary(spark, get_tokenizer_path(WORD_TOKENIZER_FILE), 1)
    texts = [generate_text(seed, 100, 500) for seed in range(20)]
    assert [
        vocabulary.encode(pa.array([text]))[0].tolist() for text in texts
    ] == reference_token_ids(WORD_TOKENIZER_FILE, texts, 1)


def test_tokenizer_with_cross_word_rules_falls_back_to_full_text(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "spaced.json"))
    ids, _ = Vocabulary(spark, str(tmp_path / "spaced.json"), 1).encode(
        pa.array(["so, this.\nends"])
    )
    assert ids.tolist() == [*tokenizer.encode("so, this.\nends").ids, 1]


@pytest.mark.parametrize(
    "ids",
    [
        generate_skewed_ids(1),
        generate_skewed_ids(513),
        generate_skewed_ids(40_001),
        np.full(5000, 9, "<u4"),
    ],
)
def test_rans_round_trip_is_lossless(ids):
    table = rans.FrequencyTable.from_bytes(
        rans.FrequencyTable.from_counts(np.bincount(ids)).to_bytes()
    )
    assert np.array_equal(
        np.concatenate(
            [rans.decode(segment, table) for segment in rans.encode(ids, table)]
        ),
        ids,
    )


def test_segments_decode_independently_and_approach_entropy_bound():
    ids = generate_skewed_ids(2_500_000)
    counts = np.bincount(ids)
    table = rans.FrequencyTable.from_counts(counts)
    first, middle, last = rans.encode(ids, table)
    assert np.array_equal(
        rans.decode(middle, table),
        ids[rans.segment_token_count(first) : -rans.segment_token_count(last)],
    )
    assert (
        8 * len(first + middle + last) < 1.04 * -np.log2(counts[ids] / len(ids)).sum()
    )
    # Flip one bit to corrupt an encoded word.
    with pytest.raises(CorruptDataError):
        rans.decode(last[:20_000] + bytes([last[20_000] ^ 64]) + last[20_001:], table)


def test_sample_round_trips_in_order(spark, sample_dir):
    doc_ids, texts = zip(
        *collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    ids = reference_token_ids(WORD_TOKENIZER_FILE, texts, 1)
    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, map(np.uint32, ids)),
    )
    assert collect_sorted_rows(token_file_contents(spark, sample_dir)) == list(expected)


def test_edge_cases_round_trip_across_multiple_files_and_blocks(
    spark, tmp_path, as_if_large
):
    docs = [
        *EDGE_CASE_DOCS,
        *((100 + i, generate_text(i, 60)) for i in range(200)),
        *[(7, "again")] * 100,
    ]
    output_dir = str(tmp_path / "with space")
    vocabulary = Vocabulary(spark, get_tokenizer_path(WORD_TOKENIZER_FILE), 1)
    write_token_files(
        with_conflicting_columns(make_documents_df(spark, docs)),
        output_dir,
        vocabulary,
        2000,
        2000,
    )

    stored_rows = collect_sorted_rows(
        read_token_files(spark, output_dir), "start", "doc_id", "n_tokens", "ids"
    )
    starts, doc_ids, token_counts, contents = zip(*stored_rows)
    expected = [
        np.uint32(ids).tobytes()
        for ids in reference_token_ids(
            WORD_TOKENIZER_FILE, [text for _, text in docs], 1
        )
    ]
    assert sort_rows(zip(doc_ids, contents)) == sort_rows(
        zip((doc_id for doc_id, _ in docs), expected)
    )
    assert list(zip(doc_ids)) == sort_rows(zip(doc_ids)) and starts == tuple(
        accumulate(token_counts[:-1], initial=0)
    )
    assert len(list((tmp_path / "with space" / "data").iterdir())) > 8

    rows_in_range = collect_sorted_rows(
        read_token_files(spark, output_dir, between=(3, 150)),
        "start",
        "doc_id",
        "n_tokens",
        "ids",
    )
    assert rows_in_range == [
        row for row in stored_rows if row[1] is not None and 3 <= row[1] <= 150
    ]
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, []), output_dir, vocabulary)


def test_read_fails_on_corrupt_file(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, [(1, generate_text(1, 99))]),
        str(tmp_path),
        Vocabulary(spark, get_tokenizer_path(WORD_TOKENIZER_FILE), 1),
    )
    (data_file,) = (tmp_path / "data").iterdir()
    # Corrupt the file by overwriting its last four bytes.
    data_file.write_bytes(data_file.read_bytes()[:-4] + b"oops")
    with pytest.raises(Exception, match="does not match its checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []),
        str(tmp_path),
        Vocabulary(spark, get_tokenizer_path(WORD_TOKENIZER_FILE), 1),
    )
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == []
