"""Where the tests find the tables they read."""

import os


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def odd_folder() -> str | None:
    """Tables with nulls, repeated rows and repeated keys, inside or next to the root; None if there are none."""
    root = data_root().rstrip("/")
    return next((path for path in (os.path.join(root, "odd"), os.path.join(os.path.dirname(root), "odd")) if os.path.isdir(path)), None)
