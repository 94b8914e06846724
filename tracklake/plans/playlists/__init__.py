"""Analyses of playlists and song positions, which are recorded only in the playlist fetches."""
