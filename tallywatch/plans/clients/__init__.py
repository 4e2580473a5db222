"""Client-level jobs: profiles, recent behaviour and links between clients."""
