"""Models trained on the RSVP archive."""
