import numpy as np
import pytest
from quarry.plans import networks as nets


def test_minimise_finds_the_least_loss_and_never_rises():
    curve = np.array([1.0, 30.0, 900.0])
    found, losses = nets.minimise(lambda w: (1 + float(curve @ (w - 2) ** 2), 2 * curve * (w - 2)), np.zeros(3), tolerance=1e-12)
    assert np.allclose(found, 2, atol=1e-3) and losses == sorted(losses, reverse=True)
