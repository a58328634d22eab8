import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(data_dir(), scale)


@pytest.fixture(scope="session")
def spark():
    from rankpulse.session import build_session, ensure_checkpoint_dir

    s = build_session("local[4]", 4, app="rankpulse-tests")
    s.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(s)
    yield s


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="rankpulse-test-")


def rows(df, cols=None):
    """Collected rows as sorted tuples, for order-insensitive comparison."""
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def history_frame(spark, data):
    """A history DataFrame from (board, index, player, adds, time) tuples; other columns
    are filled so rows stay distinct only where the test wants them to."""
    import datetime as dt

    from rankpulse import schemas

    out = []
    for b, idx, player, adds, t in data:
        t = dt.datetime.fromisoformat(t) if isinstance(t, str) else t
        out.append((b, idx, player, "Bos - PG", 0, adds, None, adds, t))
    return spark.createDataFrame(out, schemas.BUZZ_HISTORY)
