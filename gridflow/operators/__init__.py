"""DataFrame-to-DataFrame operators over landings, lines and traveller records."""
