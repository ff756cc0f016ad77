"""Dense, single-machine reference implementations of the factor models, used to verify the Spark versions."""

import numpy as np
import pandas as pd

from foreblock.queries.inputs_sql import ATTACKS, MATRIX, TYPED_RECORDS
from tests.support import sql_to_pandas

FEATURES = ["f1", "f2", "f3", "f4", "f5"]


def load_rating_matrix(data_dir: str) -> pd.DataFrame:
    return sql_to_pandas(f"WITH {MATRIX} FROM matrix", data_dir)


def load_vectors(data_dir: str, table: str) -> dict:
    return dict(sql_to_pandas(f"FROM {table}", data_dir).itertuples(index=False))


def truth(data_dir: str) -> pd.DataFrame:
    """Return the ground truth: the attacks an entry would have ``blocked``, per target day, victim and subnet."""
    return sql_to_pandas(f"WITH {TYPED_RECORDS}, {ATTACKS} FROM truth", data_dir)


def ridge(
    x: np.ndarray, y: np.ndarray, penalty: float, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    weighted_xt = x.T * weights
    return np.linalg.solve(
        weighted_xt @ x + penalty * np.eye(x.shape[1]), weighted_xt @ y
    )


class DenseAls:
    """An ALS model for one day on the dense victim-by-subnet matrix. Cells excluded from the loss have weight 0."""

    def __init__(
        self,
        ratings: pd.DataFrame,
        start: dict,
        objective: str = "ridge",
        penalty: float = 1.0,
    ):
        matrix = ratings.pivot(index="victim_id", columns="subnet", values="score")
        self.victim_ids = list(matrix.index)
        self.subnet_names = list(matrix.columns)
        self.rated = matrix.notna().to_numpy()
        scores = matrix.fillna(0).to_numpy()
        self.targets, self.weights = (
            (1.0 * self.rated, 1 + scores)
            if objective == "implicit"
            else (scores, self.rated)
        )
        self.objective, self.penalty = objective, penalty
        self.victims = np.array(
            [start.get(victim, [0.1] * 5) for victim in self.victim_ids]
        )
        self.subnets = None

    def iterate(self, num_iterations: int = 1) -> "DenseAls":
        for _ in range(num_iterations):
            self.subnets = self._refit(self.victims, self.targets.T, self.weights.T)
            self.victims = self._refit(self.subnets, self.targets, self.weights)
        return self

    def squared_error(self) -> float:
        return (
            self.weights * (self.targets - self.victims @ self.subnets.T) ** 2
        ).sum()

    def vectors(self) -> dict[tuple[str, str], np.ndarray]:
        victims = {
            ("victim", str(victim)): vector
            for victim, vector in zip(self.victim_ids, self.victims)
        }
        return victims | {
            ("subnet", subnet): vector
            for subnet, vector in zip(self.subnet_names, self.subnets)
        }

    def _refit(
        self, fixed: np.ndarray, targets: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        scales = (
            weights.sum(axis=1)
            if self.objective == "weighted"
            else np.ones(len(weights))
        )
        return np.array(
            [
                ridge(fixed, y, self.penalty * scale, w)
                for y, w, scale in zip(targets, weights, scales)
            ]
        )


def build_daily_models(
    data_dir: str, objective: str = "ridge", penalty: float = 1.0
) -> dict[int, DenseAls]:
    """Return an unfitted model for each day's ratings, initialized from the saved victim vectors."""
    initial_vectors = load_vectors(data_dir, "victim_factors")
    ratings_by_day = load_rating_matrix(data_dir).groupby("target_day")
    return {
        day: DenseAls(ratings, initial_vectors, objective, penalty)
        for day, ratings in ratings_by_day
    }


def top_subnets(
    vector: np.ndarray, subnet_vectors: dict, k: int, decimals: int
) -> list[tuple[str, float]]:
    """Return the top ``k`` (subnet, score) pairs by score rounded to ``decimals``, breaking ties by subnet name."""
    scored = [
        (subnet, float(np.dot(vector, features)))
        for subnet, features in subnet_vectors.items()
    ]
    return sorted(scored, key=lambda entry: (-round(entry[1], decimals), entry[0]))[:k]
