"""Tests for splitting Arrow string arrays into words."""

import numpy as np
import pyarrow as pa

from cartlake.llm.batches import split_words


def test_split_words_ignores_bytes_past_last_offset(monkeypatch):
    # The trailing bytes simulate uninitialized memory left after the buffer by an earlier allocation.
    texts = pa.StringArray.from_buffers(
        1, pa.py_buffer(np.int32([0, 5])), pa.py_buffer(b"last \xff\xff\xff\xff")
    )
    monkeypatch.setattr(pa.compute, "utf8_lower", lambda array: array)
    assert split_words(texts).spellings == ["last"]
