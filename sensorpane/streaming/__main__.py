"""``python -m sensorpane.streaming`` runs the publishing service."""

from sensorpane.streaming.service import main

if __name__ == "__main__":
    main()
