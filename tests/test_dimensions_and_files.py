"""Generated dimensions and loading CSV files from a folder."""

import os
import random
import tempfile

import pytest

from dropgrid.operators.dimensions import grid_dimension
from tests import golden as G


def test_grid_dimension_matches_rule(spark):
    cells = grid_dimension(spark).collect()
    assert len(cells) == 100
    assert all(c.cell_id == G.cell(c.x, c.y) and c.cell_status == "open" for c in cells)
    assert {(c.x, c.y) for c in cells} == {(x, y) for x in range(-5, 5) for y in range(-5, 5)}


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


VEHICLE_HEADER = "any,words,at,the,top"
KINDS = ["plain", "", "a,b", 'said ""yes""', "two\nlines", "\n", "ends in return\r", "naïve 日本"]
