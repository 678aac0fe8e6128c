"""Graph analyses of client ownership and of projects linked by shared people."""
