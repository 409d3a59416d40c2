import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loanbook.llm import varbyte
from loanbook.llm.arrays import code_points, from_binary, to_binary, word_hashes
from loanbook.llm.tasks import iter_batch_slices

examples = settings(max_examples=200, deadline=None, database=None)


@examples
@given(st.lists(st.text("ab \né\0", max_size=60), min_size=2))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = word_hashes(pa.array(texts)[1:], b" \n")
    words = [word for text in texts[1:] for word in text.split()]
    assert np.diff(offsets).tolist() == [len(text.split()) for text in texts[1:]]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@examples
@given(st.lists(st.text()))
def test_texts_round_trip_through_code_points_and_binary(texts):
    codes, offsets = from_binary(
        to_binary(*code_points(pa.array(texts, pa.string()))), "<u4"
    )
    assert [
        "".join(map(chr, codes[start:stop]))
        for start, stop in zip(offsets, offsets[1:])
    ] == texts


def test_batch_slices_respect_size_and_row_limits_without_splitting_values():
    texts = pa.array(["aa", "bb", "c" * 9, "", "", "", "", "d"])
    assert [(rows.start, rows.stop) for rows in iter_batch_slices(texts, 4, 3)] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 8),
    ]


@examples
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_varbyte_round_trips_with_minimal_bytes(numbers):
    control, data = varbyte.encode(np.array(numbers, np.uint32))
    assert varbyte.decode(control, data, len(numbers)).tolist() == numbers
    assert len(data) == sum(
        max((number.bit_length() + 7) // 8, 1) for number in numbers
    )


def test_varbyte_stores_lengths_in_separate_control_bytes():
    control, data = varbyte.encode(np.array([1, 256, 65536, 2**24, 7]))
    assert (control, data.hex()) == (
        bytes([0b11100100, 0]),
        "01" "0001" "000001" "00000001" "07",
    )
