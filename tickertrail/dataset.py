"""Access to a landing directory and the base DataFrames that most queries build on."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickertrail.plans import accounts, candles, mentions, posts, returns
from tickertrail.sources import inputs, responses


@dataclass(frozen=True)
class Dataset:
    """The inputs in ``data_dir``, each stored as ``<name>.parquet``. All DataFrames are lazy."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of the input ``name``."""
        return inputs.get_input_path(self.data_dir, name)

    def read(self, name: str) -> DataFrame:
        """Read the raw input ``name`` as a batch DataFrame."""
        return inputs.read_input(self.spark, name, self.path(name))

    def stream(
        self, name: str, files_per_batch: int = inputs.FILES_PER_BATCH
    ) -> DataFrame:
        """Read the raw input ``name`` as a file stream."""
        return inputs.stream_input(self.spark, name, self.path(name), files_per_batch)

    @property
    def posts(self) -> DataFrame:
        """Parsed posts, with one row per fetch (not deduplicated)."""
        return posts.parse_posts(self.read("posts"))

    @property
    def mentions(self) -> DataFrame:
        """Mentions deduplicated by account, ticker and timestamp."""
        return mentions.ticker_mentions(self.posts)

    @property
    def picks(self) -> DataFrame:
        """The first mention date for each account and ticker."""
        return mentions.first_mentions(self.posts)

    @property
    def candles(self) -> DataFrame:
        """The raw price feed, including duplicates and corrections."""
        return self.read("candles")

    @property
    def bars(self) -> DataFrame:
        """Cleaned daily bars, one per ticker and day."""
        return candles.daily_bars(self.candles)

    @property
    def responses(self) -> DataFrame:
        """Decoded price-history responses."""
        return responses.decode_responses(self.read("quote_responses"))

    @property
    def results(self) -> DataFrame:
        """Each pick's returns since its first mention."""
        return returns.compute_returns_since_mention(
            self.picks, candles.day_ends(self.candles)
        )

    @property
    def scored_picks(self) -> DataFrame:
        """Results with a non-null close return."""
        return accounts.scored_picks(self.results)
