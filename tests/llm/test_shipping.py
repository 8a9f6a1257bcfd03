"""Objects that tasks use work in a Python process that cannot import this package."""

import pickle
import subprocess
import sys

import pytest

from folioflow.llm.byte_pairs import BytePairs
from folioflow.llm.passage_dedup import WordHashes
from folioflow.llm.quality_classifier import WordShapes
from folioflow.llm.tokens import TextEncoder

CALL = """
import pickle, sys
sys.modules["folioflow"] = None  # importing it fails, wherever it may be installed
helper, method = pickle.load(sys.stdin.buffer)
sys.stdout.buffer.write(pickle.dumps(repr(getattr(helper, method)("Two “plain” words, 漢字."))))
"""


@pytest.mark.parametrize("kind, method", [(BytePairs, "encode"), (TextEncoder, "__call__"), (WordHashes, "read"), (WordShapes, "read")])
def test_instances_bring_their_code(tokenizer, tmp_path, kind, method):
    helper = kind(tokenizer.to_str()) if kind in (BytePairs, TextEncoder) else kind(64) if kind is WordShapes else kind()
    done = subprocess.run([sys.executable, "-c", CALL], input=pickle.dumps((helper, method)), capture_output=True, cwd=tmp_path, check=True)
    assert pickle.loads(done.stdout) == repr(getattr(helper, method)("Two “plain” words, 漢字."))
