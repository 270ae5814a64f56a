import numpy as np
import pytest
from tests import point_clouds as clouds


def test_equidistant_point_is_assigned_lowest_cluster_id(spark):
    points = clouds.to_point_set(spark, [[1, 0, 0]])
    for centres in ([[2 / 3, 0, 0], [4 / 3, 0, 0]], [[4 / 3, 0, 0], [2 / 3, 0, 0]]):
        assert clouds.collect_column(
            points.label_customers(np.array(centres))
        ).tolist() == [0]
