"""DataFrame -> DataFrame business operators, one module per area.

* ``contracts``  - totals, invoiced metres, progress, register, watchlist, line values.
* ``invoices``   - contract links and references, VAT totals, compositions, line values.
* ``samples``    - sample repricing, printed unit prices, totals.
* ``rates``      - the day's quote, pinned rates, latest quote, trend, history, calendar.
* ``production`` - steps, batches, grades, inspection rollups and histories.
* ``search``     - search, autocomplete, key lookups and paging.
* ``dashboard``  - KPIs, trend, follow-ups, activity and the one-row figures.
* ``documents``  - printable invoice, contract and sample documents.
* ``quality``    - form rules, normalization, orphan references, text cleaning.
* ``changes``    - inserts, updates, deletes, cascades and gap-free numbering.
* ``intake``     - invoice intake from submitted forms.
* ``ordinals``   - positions in an ordered list without a single-task window.
"""
