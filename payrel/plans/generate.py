"""Generate a complete synthetic delivery that the loader accepts."""

from dataclasses import dataclass
from decimal import Decimal

from payrel.functions.draws import DEFAULT_SEED
from payrel.operators.dashboard import failure_rate_by
from payrel.profile import DEFAULT, Profile
from payrel.sources.csv_files import read_csv_star, write_csv_star
from payrel.star import Star
from payrel.synthesis.payments import generate_transactions


@dataclass(frozen=True)
class GeneratedDelivery:
    """Generated tables as read back from CSV, with the payment count and failure rate."""

    star: Star
    payments: int
    failure_rate: Decimal | None


def generate_delivery(
    dimensions: Star,
    num_rows: int,
    target: str,
    seed: int = DEFAULT_SEED,
    profile: Profile = DEFAULT,
) -> GeneratedDelivery:
    """Generate ``num_rows`` payments from the dimensions and publish all seven tables as CSV."""
    payments = generate_transactions(dimensions, num_rows, seed, profile)
    write_csv_star(dimensions.replacing(txns=payments), target)
    written_star = read_csv_star(payments.sparkSession, target)
    summary = failure_rate_by(written_star.txns, []).first()
    return GeneratedDelivery(written_star, summary.total, summary.failure_rate)
