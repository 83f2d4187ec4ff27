"""DataFrame-to-DataFrame transforms.

The main pipeline, in order: ``cleaning`` turns reports into fixes, ``detection`` pairs them,
``sequencing`` adds course steps, ``reconstruction`` rebuilds each case, and ``reports`` and
``charts`` present it. ``search`` orchestrates these stages and is the place to start reading.

Further analysis:

- encounters: ``approach``, ``episodes``, ``steering``, ``triage``, ``notices``, ``tuning``
- arbitrary vessel pairs: ``passes``, ``between_reports``
- single tracks: ``points``, ``movements``, ``track_filters``, ``vessels``
- data quality: ``quality``, ``untangling``
- locations: ``areas``, ``traffic``

Building blocks that avoid data skew at scale: ``copies``, ``skew``, ``proximity``,
``intervals``, ``spans``, ``ranking`` and ``components``.
"""
