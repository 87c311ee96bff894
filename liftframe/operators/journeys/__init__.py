"""User journey analytics: ordered funnels, sessions, paths and retention."""
