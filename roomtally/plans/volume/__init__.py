"""Chat volume over time: scorecards, trends and load profiles per client."""
