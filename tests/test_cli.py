"""The command-line entry point knows every job."""


def test_cli_runs_a_job(tmp_path):
    import os
    import subprocess
    import sys

    from tests.conftest import data_root
    source = os.path.join(data_root(), "sf0.001")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo}
    done = subprocess.run([sys.executable, "-m", "kirana", "order_count", source, "--out", str(tmp_path / "out"),
                           "--master", "local[2]"], capture_output=True, text=True, env=env, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert os.path.isdir(tmp_path / "out" / "result")
