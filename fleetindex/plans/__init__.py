"""The catalogue's data products as DataFrame-to-DataFrame functions."""
