"""Code serialised for the executors loads without the library being installed."""

from __future__ import annotations

import subprocess
import sys

from pyspark import cloudpickle

from tallyfold.llm import infilling, manifest, simhash
from tallyfold.llm.page_layout import Layout

UNPICKLE_SCRIPT = (
    "import pickle, sys; sys.modules['tallyfold'] = None; pickle.load(sys.stdin.buffer)"
)


def test_executor_code_and_config_unpickle_without_the_library():
    payload = [
        (simhash._compute_fingerprint, simhash._link_tiles, simhash.SimHash()),
        (manifest._compute_version_roots, manifest.TreeShape()),
        (infilling.rearrange, infilling.restore, infilling.InfillingConfig()),
        Layout,
    ]
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_SCRIPT],
        input=cloudpickle.dumps(payload),
        check=True,
    )
