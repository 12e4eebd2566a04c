"""Test that code sent to executors can be deserialized without this library installed."""

import subprocess
import sys

from pyspark import cloudpickle

from trialworks.llm.bin_evolution import Island
from trialworks.llm.cross_polytope import CrossPolytopeHash
from trialworks.llm.kneser_ney import KneserNeyModel, Scorer, Smoothing
from trialworks.llm.pii.redaction import Detector
from trialworks.llm.pseudo_likelihood import MaskedModel
from trialworks.llm.reprints import _extract_anchors
from trialworks.llm.simhash import text_fingerprints
from trialworks.llm.token_pieces import Encoder

UNPICKLE_SCRIPT = "import pickle, sys; sys.modules['trialworks'] = None; pickle.load(sys.stdin.buffer)"


def test_models_unpickle_without_library_installed():
    language_models = [KneserNeyModel, Scorer, Smoothing, _extract_anchors, MaskedModel]
    other_objects = [Island, CrossPolytopeHash, Detector, Encoder, text_fingerprints]
    pickled = cloudpickle.dumps([*language_models, *other_objects])
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_SCRIPT], input=pickled, check=True, timeout=120
    )
