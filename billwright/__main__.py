from billwright.cli import main

main()
