"""Test that objects serialized into tasks load on executors without this package installed."""

from __future__ import annotations

import subprocess
import sys

import numpy as np
from pyspark import cloudpickle

from liftframe.llm import decontamination, jobs, repeated_bytes, repeated_words
from liftframe.llm.ordinal import CumulativeLinkModel
from liftframe.llm.part_enum import PartEnum, SimilarityConfig
from liftframe.llm.pieces import BpeModel
from liftframe.llm.pii import PiiTagger
from liftframe.llm.skip_chain import SkipChainCrf
from liftframe.llm.stretches import RepeatSearch
from liftframe.llm.toxicity import ToxicityModel
from liftframe.llm.words import WordBuffer

UNPICKLE_SCRIPT = (
    "import pickle, sys; sys.modules['liftframe'] = None; pickle.load(sys.stdin.buffer)"
)


def test_task_objects_unpickle_without_package_installed():
    task_objects = [
        BpeModel(jobs.get_default_model_file()),
        RepeatSearch(WordBuffer, 20, repeated_words._mark_first_occurrences),
        RepeatSearch(
            repeated_bytes.ByteTokens, 200, repeated_bytes._mark_unique_windows
        ),
        (PartEnum(80), SimilarityConfig()),
        decontamination._ShardIndex([("1", b"some words")], 10),
        PiiTagger(SkipChainCrf(2)),
        ToxicityModel(
            np.zeros(0), CumulativeLinkModel(np.zeros(1), np.zeros(0), np.zeros(0))
        ),
    ]
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_SCRIPT],
        input=cloudpickle.dumps(task_objects),
        check=True,
    )
