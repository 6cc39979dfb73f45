"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

``typed_feed`` holds the jobs over the typed season feed, ``season_files`` the
jobs that start from the raw season files, ``quality`` the data checks.
"""
