"""End-to-end jobs: news search and refresh, quotes, symbol resolution, reports."""
