import re

import numpy as np
import pyarrow as pa

from tallyframe.llm import words as W


def test_words_are_those_of_the_pattern():
    texts = ["abc def", "def abc", None, "", " x\ty", "Abc", "é a—b 1", "zz" * 400_000 + " q", "q", "a\x1cb\x85c"]
    for table, pattern in ((W.NON_SPACE, r"[^\x20\x09-\x0D]+"), (W.LETTERS_DIGITS, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        got = W.split(pa.array(texts), table, lower=True)
        want = [re.findall(pattern, (t or "").lower() if (t or "").isascii() else t) for t in texts]
        assert np.diff(got.first).tolist() == [len(w) for w in want]
        flat = [x for w in want for x in w]
        assert [bytes(got.data[a:b]).decode().lower() for a, b in zip(got.begin, got.end)] == flat
        assert len(set(got.hash.tolist())) == len(set(flat))


def test_windows_hash_equal_runs_alike():
    got = W.split(pa.array(["a b c d e", "x b c d y"]), W.NON_SPACE)
    for size in (1, 2, 3, 5, 7):
        runs = W.windows(got.hash, size)
        assert len(runs) == max(0, 10 - size + 1)
        assert len(W.whole_windows(got, size)) == 2 * max(0, 5 - size + 1)
    assert W.windows(got.hash, 3)[1] == W.windows(got.hash, 3)[6]
