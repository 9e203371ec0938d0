"""End-user analytics: profiles, retention and time to repeat contact."""
