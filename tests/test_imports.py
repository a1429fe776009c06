"""Every library module imports in a fresh process with no Spark session."""

from __future__ import annotations

import os
import pkgutil
import subprocess
import sys

import buzzscope


def test_modules_import_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(buzzscope.__path__, "buzzscope.")]
    code = "import importlib\n" + "".join(f"importlib.import_module({n!r})\n" for n in names)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(buzzscope.__file__)))
    done = subprocess.run([sys.executable, "-c", code], cwd=repo, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert len(names) >= 20
