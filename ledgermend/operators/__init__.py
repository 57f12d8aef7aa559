"""DataFrame operators of the repair: detection, candidates, requests, totals, checks and reports."""
